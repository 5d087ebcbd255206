-- uses: member_type_history, fee_bands
SELECT message_id, booked_at, f.member_id, f.period, amount, h.member_id IS NOT NULL AS registered,
    h.member_type AS registered_type, min(b.fee) AS fee, min(b.fee - amount)::DECIMAL(13, 2) AS balance
FROM payment_feed f
LEFT JOIN member_type_history h ON h.member_id = f.member_id
    AND coalesce(valid_from, '-infinity') <= booked_at AND booked_at < coalesce(valid_to, 'infinity')
LEFT JOIN fee_bands b ON b.period = f.period AND b.member_type = h.member_type
GROUP BY ALL
