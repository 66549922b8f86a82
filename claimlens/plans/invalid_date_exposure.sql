-- Money exposure of claims with an invalid service date, per status.
WITH inv AS (SELECT * FROM cleaned WHERE service_date_invalid = 1),
t AS (SELECT CAST(count(*) AS BIGINT) AS invalid_rows, sum(settled_amount) AS settled_total,
             bool_and(COALESCE(settled_amount > 0, FALSE)) AS all_paid FROM inv)
SELECT status, CAST(count(*) AS BIGINT) AS status_rows, any_value(t.invalid_rows) AS invalid_rows,
       any_value(t.settled_total) AS settled_total, any_value(t.all_paid) AS all_paid
FROM inv CROSS JOIN t GROUP BY status
