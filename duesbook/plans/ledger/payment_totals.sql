SELECT member_id, count(*) AS payment_count, sum(amount) AS paid FROM payments GROUP BY member_id
