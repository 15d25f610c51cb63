SELECT * FROM {{flow_runs}}
