-- uses: reconcile_fees
SELECT * FROM reconcile_fees
