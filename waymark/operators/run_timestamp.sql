-- uses: address_view
-- The run times stamped on the view rows.
SELECT ts_address_delivered, count(*) AS n FROM address_view GROUP BY ts_address_delivered
