WITH checked AS (
    SELECT *, list_concat(if(amount < 10, ['small_amount'], []), if(delivery_date < order_date, ['early_delivery'], []))
              AS failed_checks
    FROM staged_orders WHERE amount IS NULL OR amount >= 0
)
SELECT stage_id, order_no, amount, len(failed_checks) = 0 AS is_valid, failed_checks FROM checked
