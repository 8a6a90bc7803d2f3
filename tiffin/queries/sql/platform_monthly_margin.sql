WITH parts AS (
    SELECT date_trunc('month', settlement_date)::DATE AS month, orders_total_sum AS sales,
           order_processing_fee AS fee, orders_bonus_granted_sum AS granted
    FROM ({{settlement_report}})
    UNION ALL BY NAME
    SELECT month, payout, order_status, 0.05 * tip_sum AS kept FROM ({{rated_orders}})
)
SELECT month, coalesce(sum(sales), 0)::DECIMAL(19,4) AS sales_sum, coalesce(sum(fee), 0)::DECIMAL(19,4) AS fee_sum,
       coalesce(sum(granted), 0)::DECIMAL(19,4) AS bonus_granted_sum,
       coalesce(sum(payout), 0)::DECIMAL(19,4) AS courier_pay_sum,
       coalesce(sum(payout) FILTER (WHERE order_status = 'CANCELLED'), 0)::DECIMAL(19,4) AS cancelled_pay_sum,
       coalesce(sum(kept), 0)::DECIMAL(19,4) AS tips_kept_sum,
       (fee_sum + tips_kept_sum - courier_pay_sum)::DECIMAL(19,4) AS margin
FROM parts
GROUP BY month
