-- Customer status values in use, exactly as stored.
SELECT DISTINCT status FROM customers
