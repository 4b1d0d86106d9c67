-- One row per event-level option element (DuckDB).
SELECT e.event_id, e.time_stamp, e.ip, e.collection, e.product_id, CAST(u.pos AS INTEGER) AS option_position,
       u.o.option_label, u.o.value_label, u.o.alloy, u.o.diamond, u.o.pearlcolor, u.o.stone
FROM behavior_log e,
     (SELECT unnest(e.option) AS o, generate_subscripts(e.option, 1) AS pos) AS u
