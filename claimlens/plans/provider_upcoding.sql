-- Usual price of what a provider bills against the usual price of its diagnoses.
WITH b AS (SELECT benefit_code, median(invoice_amount) AS price FROM cleaned GROUP BY benefit_code),
l AS (SELECT provider_name, price, avg(price) OVER (PARTITION BY icd_code) AS expected
      FROM cleaned JOIN b USING (benefit_code)
      WHERE provider_name IS NOT NULL AND price IS NOT NULL AND icd_code <> 'UNKNOWN')
SELECT provider_name, count(*) AS lines, round(sum(price), 6) AS billed_price, sum(expected) AS expected_price,
       sum(price) / NULLIF(sum(expected), 0) AS upcoding_index
FROM l GROUP BY provider_name
