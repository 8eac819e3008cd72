SELECT item_id, text FROM benchmark
