-- uses: fee_bands
SELECT * REPLACE (coalesce(period, -1) AS period, coalesce(fee, -1)::DECIMAL(12, 2) AS fee) FROM fee_bands
