-- uses: training_features
SELECT
    order_id,
    (('0x' || md5(order_id)[:8])::BIGINT % 100)::INTEGER AS bucket,
    if(bucket < 80, 'train', 'test') AS split
FROM training_features
