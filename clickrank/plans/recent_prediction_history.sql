-- Twenty newest served predictions without client fields (DuckDB).
SELECT _id, input, predictions, top1_country, createdAt, updatedAt FROM prediction_log ORDER BY createdAt DESC, _id DESC LIMIT 20
