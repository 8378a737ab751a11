"""DuckDB reference query for training request validation."""

from weirflow.plans.inputs_sql import utc_sql, parse_timestamp_sql

REQUEST_VALIDATION_RESULTS = rf"""
    SELECT request_id,
           CASE WHEN dataset_name != '' THEN 'CSV'
                WHEN len(data_tags) > 0 AND start_time != '' AND end_time != '' THEN 'HISTORIAN'
                ELSE 'NONE' END AS source,
           if(predict_steps > 0, predict_steps, 8) AS predict_steps,
           if(sampling_interval > 0, sampling_interval, 300) AS sampling_interval,
           CASE lower(model_type)
                WHEN '' THEN 'boosted' WHEN 'catboost' THEN 'boosted' WHEN 'xgboost' THEN 'boosted_subsampled'
                WHEN 'lightboost' THEN 'boosted_min_leaf' WHEN 'lightgbm' THEN 'boosted_min_leaf'
                WHEN 'rf' THEN 'forest' WHEN 'lstm' THEN 'recurrent' WHEN 'auto' THEN 'auto' END AS family,
           if(regexp_full_match(model_name, '[\s\pZ]*'), 'model_' || strftime({utc_sql("received_at")}, '%Y%m%d%H%M%S'),
              model_name) AS model_name,
           CASE WHEN source = 'NONE' THEN 'NO_SOURCE'
                WHEN source = 'CSV' AND NOT EXISTS (
                    SELECT 1 FROM dataset_files
                    WHERE file_path IN (dataset_name, 'datasets/' || dataset_name, 'data/datasets/' || dataset_name))
                    THEN 'NO_DATASET'
                WHEN source = 'HISTORIAN' AND ({parse_timestamp_sql("start_time")} <= {parse_timestamp_sql("end_time")}) IS NOT TRUE
                    THEN 'BAD_RANGE'
                WHEN family IS NULL THEN 'BAD_MODEL_TYPE'
                ELSE 'ACCEPTED' END AS verdict
    FROM train_requests"""
