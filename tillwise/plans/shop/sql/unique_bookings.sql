SELECT DISTINCT * FROM shop_transactions
