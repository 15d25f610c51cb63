SELECT * FROM {{order_outcomes}}
