-- Each recorded (delivery id, run time) with the id and folder its UTC date implies.
SELECT delivery_id, delivery_date,
       'DELIVERY_' || strftime(timezone('UTC', delivery_date), '%Y%m%d') AS derived_id,
       strftime(timezone('UTC', delivery_date), '%Y%m%d') AS folder,
       'DELIVERY_' || strftime(timezone('UTC', delivery_date), '%Y%m%d') = delivery_id AS matches
FROM (SELECT DISTINCT delivery_id, delivery_date FROM address_delivery_metadata)
