WITH s AS (
  SELECT image_id, anchor, box, list_transform(class_probs, lambda p: confidence * p) AS sc FROM detections
  WHERE confidence IS NOT NULL
), b AS (
  SELECT image_id, anchor, box, list_max(sc) AS score, CAST(list_position(sc, list_max(sc)) - 1 AS INTEGER) AS class_id
  FROM s
)
SELECT image_id, anchor, class_id, score,
       (box[2] - box[4] / 2) * 720 AS y1, (box[1] - box[3] / 2) * 1280 AS x1,
       (box[2] + box[4] / 2) * 720 AS y2, (box[1] + box[3] / 2) * 1280 AS x2
FROM b WHERE score >= 0.6
