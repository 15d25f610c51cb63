WITH anchors AS (
    SELECT 1 AS build_no, CAST(min(loaded_on) AS DATE) AS anchor FROM staged_orders
    UNION ALL
    SELECT 2, CAST(max(loaded_on) AS DATE) FROM staged_orders
), days AS (
    SELECT anchor + CAST(ahead AS INTEGER) AS date, min(build_no) AS build_no
    FROM anchors, range(366) AS offsets (ahead) WHERE anchor IS NOT NULL GROUP BY 1
)
SELECT strftime(date, '%Y%m%d')::INTEGER AS id, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       day(date)::INTEGER AS day, quarter(date)::INTEGER AS quarter, week(date)::INTEGER AS week_no,
       isodow(date)::INTEGER - 1 AS weekday_no, (isodow(date) > 5)::INTEGER AS weekend_flag, build_no
FROM days
