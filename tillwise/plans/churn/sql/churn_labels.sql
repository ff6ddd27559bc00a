-- uses: buyer_months
SELECT snapshot_month, customer_id, churn FROM buyer_months
