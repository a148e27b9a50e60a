-- Customers per exact status with the share of all customers.
SELECT status, count(*) AS customers,
       round_even(CAST(count(*) AS DECIMAL(38,6)) * 100 / (SELECT count(*) FROM customers), 1)::DOUBLE AS share_pct
FROM customers GROUP BY 1
