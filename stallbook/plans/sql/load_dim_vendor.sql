SELECT vendor_id, vendor_name
FROM vendor_snapshots
QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY batch_no) = 1
