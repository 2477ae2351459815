WITH raw AS (SELECT arrived_at, file_seq, payload, CASE WHEN json_valid(payload) THEN payload END AS pj FROM raw_events),
typed AS (
  SELECT arrived_at, file_seq, pj,
    coalesce(json_type(pj) = 'OBJECT', false) AS is_obj,
    json_type(pj, '$.user_id') AS tu, json_extract_string(pj, '$.user_id') AS su,
    json_type(pj, '$.product_id') AS tp, json_extract_string(pj, '$.product_id') AS sp,
    json_type(pj, '$.event_type') AS te, json_extract_string(pj, '$.event_type') AS se,
    json_type(pj, '$.experiment_group') AS tg, json_extract_string(pj, '$.experiment_group') AS sg,
    json_type(pj, '$.revenue') AS tr, json_extract_string(pj, '$.revenue') AS sr,
    json_type(pj, '$.margin') AS tm, json_extract_string(pj, '$.margin') AS sm
  FROM raw),
parsed AS (
  SELECT arrived_at, file_seq, is_obj,
    CASE WHEN tu IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_full_match(su, '-?[0-9]+') THEN try_cast(su AS BIGINT) END AS user_id,
    CASE WHEN tp IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_full_match(sp, '-?[0-9]+') THEN try_cast(sp AS BIGINT) END AS product_id,
    CASE WHEN te = 'VARCHAR' THEN lower(regexp_replace(se, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS event_type,
    CASE WHEN tg = 'VARCHAR' THEN lower(regexp_replace(sg, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS experiment_group,
    CASE WHEN tr IS NULL THEN 0.0 WHEN tr IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN sr::DOUBLE END AS revenue,
    (tr IS NULL OR tr IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS rev_ok,
    CASE WHEN tm IS NULL THEN 0.0 WHEN tm IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN sm::DOUBLE END AS margin,
    (tm IS NULL OR tm IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS mar_ok
  FROM typed),
checked AS (
  SELECT *, CASE
    WHEN NOT is_obj THEN 'bad_json'
    WHEN user_id IS NULL THEN 'bad_user_id'
    WHEN product_id IS NULL THEN 'bad_product_id'
    WHEN event_type IS NULL OR event_type NOT IN ('view', 'click', 'cart_add', 'purchase') THEN 'bad_event_type'
    WHEN experiment_group IS NULL OR experiment_group NOT IN ('control', 'margin_boost') THEN 'bad_group'
    WHEN NOT rev_ok THEN 'bad_revenue'
    WHEN NOT mar_ok THEN 'bad_margin' END AS reject_reason
  FROM parsed),
validated AS (
  SELECT arrived_at, file_seq,
    CASE WHEN reject_reason IS NULL THEN user_id END AS user_id,
    CASE WHEN reject_reason IS NULL THEN product_id END AS product_id,
    CASE WHEN reject_reason IS NULL THEN event_type END AS event_type,
    CASE WHEN reject_reason IS NULL THEN experiment_group END AS experiment_group,
    CASE WHEN reject_reason IS NULL THEN revenue END AS revenue,
    CASE WHEN reject_reason IS NULL THEN margin END AS margin,
    reject_reason
  FROM checked),
valid AS (SELECT * FROM validated WHERE reject_reason IS NULL),
cat AS (SELECT DISTINCT product_id, price, margin FROM grocery_products),
stored AS (SELECT DISTINCT user_id, group_name FROM group_assignments WHERE experiment_id = 'rerank_weights_v1'),
attributed AS (
  SELECT v.arrived_at, v.user_id, v.product_id, v.event_type,
    coalesce(s.group_name, CASE WHEN v.user_id % 2 = 0 THEN 'control' ELSE 'margin_boost' END) AS group_name,
    v.experiment_group AS reported_group,
    coalesce(s.group_name, CASE WHEN v.user_id % 2 = 0 THEN 'control' ELSE 'margin_boost' END) <> v.experiment_group AS group_mismatch,
    CASE WHEN v.event_type = 'purchase' THEN c.price WHEN c.price IS NOT NULL THEN 0.0 END AS revenue,
    c.margin AS margin
  FROM valid v LEFT JOIN cat c ON v.product_id = c.product_id LEFT JOIN stored s ON v.user_id = s.user_id)
SELECT * FROM attributed
