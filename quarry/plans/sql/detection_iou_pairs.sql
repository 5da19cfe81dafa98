WITH s AS (
  SELECT image_id, anchor, box, list_transform(class_probs, lambda p: confidence * p) AS sc FROM detections
  WHERE confidence IS NOT NULL
), b AS (
  SELECT image_id, anchor,
         (box[2] - box[4] / 2) * 720 AS y1, (box[1] - box[3] / 2) * 1280 AS x1,
         (box[2] + box[4] / 2) * 720 AS y2, (box[1] + box[3] / 2) * 1280 AS x2
  FROM s WHERE list_max(sc) >= 0.6
), p AS (
  SELECT a.image_id, a.anchor AS anchor_a, c.anchor AS anchor_b,
         greatest(0, least(a.x2, c.x2) - greatest(a.x1, c.x1)) * greatest(0, least(a.y2, c.y2) - greatest(a.y1, c.y1)) AS inter,
         (a.x2 - a.x1) * (a.y2 - a.y1) + (c.x2 - c.x1) * (c.y2 - c.y1) AS areas
  FROM b a JOIN b c ON a.image_id = c.image_id AND a.anchor < c.anchor
)
SELECT image_id, anchor_a, anchor_b, CASE WHEN areas - inter <> 0 THEN inter / (areas - inter) ELSE 0 END AS iou
FROM p WHERE (CASE WHEN areas - inter <> 0 THEN inter / (areas - inter) ELSE 0 END) > 0
