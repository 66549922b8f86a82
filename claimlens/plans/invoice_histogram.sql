-- 60 equal-width bins of log10 invoice amounts.
WITH v AS (SELECT log10(invoice_amount) AS x FROM cleaned WHERE invoice_amount > 0),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
c AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 60), 59) AS INTEGER) AS bin, count(*) AS n FROM v, r GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, r.lo + b.bin * (r.hi - r.lo) / 60 AS lower,
       CASE WHEN b.bin = 59 THEN r.hi ELSE r.lo + (b.bin + 1) * (r.hi - r.lo) / 60 END AS upper,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM (SELECT range AS bin FROM range(60)) b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin
