-- Invoice over the median invoice of its benefit code, capped at 10.
SELECT hash_invoice_no, benefit_code, invoice_amount, amount_vs_benchmark FROM full_table
