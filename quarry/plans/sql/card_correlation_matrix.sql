WITH c AS (
  SELECT * REPLACE (CASE WHEN isnan(minimum_payments) THEN NULL ELSE minimum_payments END AS minimum_payments,
                    CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit)
  FROM card_customers
), long AS (
  SELECT cust_id, name, value FROM (
    UNPIVOT (SELECT cust_id, balance, balance_frequency, purchases, oneoff_purchases, installments_purchases,
                    cash_advance, purchases_frequency, oneoff_purchases_frequency, purchases_installments_frequency,
                    cash_advance_frequency, cash_advance_trx::DOUBLE AS cash_advance_trx,
                    purchases_trx::DOUBLE AS purchases_trx, credit_limit, payments, minimum_payments, prc_full_payment
             FROM c)
    ON COLUMNS(* EXCLUDE (cust_id)) INTO NAME name VALUE value)
)
SELECT a.name AS col_a, b.name AS col_b,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS corr,
       count(*) AS n
FROM long a JOIN long b USING (cust_id)
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY 1, 2
