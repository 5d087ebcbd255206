SELECT *, if(paid_date <= DATE '2025-01-01', 'clean', 'rejected') AS bucket FROM payments
