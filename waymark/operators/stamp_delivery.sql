-- uses: address_view
-- Every view row with the run's delivery id and time.
SELECT v.*, $run_delivery_id AS delivery_id, $as_of AS delivery_date FROM address_view v
