-- 80 equal-width bins of the floored filing lag up to 400 days.
WITH v AS (SELECT x FROM (SELECT CAST(CASE WHEN lag < 0 THEN 0 ELSE lag END AS DOUBLE) AS x FROM (
              SELECT floor(datediff('microsecond', service_date, claim_date) / 86400000000) AS lag FROM cleaned))
           WHERE x <= 400),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
c AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 80), 79) AS INTEGER) AS bin, count(*) AS n FROM v, r GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, r.lo + b.bin * (r.hi - r.lo) / 80 AS lower,
       CASE WHEN b.bin = 79 THEN r.hi ELSE r.lo + (b.bin + 1) * (r.hi - r.lo) / 80 END AS upper,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM (SELECT range AS bin FROM range(80)) b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin
