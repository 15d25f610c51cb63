SELECT stage_id, flow_run_id, if(count(nullif(currency, '')) OVER batch = 0, 'EUR', currency) AS currency,
       if(count(nullif(author, '')) OVER batch = 0, 'import', author) AS author, 'batch' AS channel
FROM staged_orders
WINDOW batch AS (PARTITION BY flow_run_id)
