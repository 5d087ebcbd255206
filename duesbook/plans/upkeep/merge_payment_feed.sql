SELECT DISTINCT * FROM payment_feed UNION ALL BY NAME SELECT * FROM payments
