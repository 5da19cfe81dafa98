"""Object-detector output: score filtering, overlap pairs, non-maximum suppression and screen time.

Overlapping pairs are found with a spatial grid join instead of comparing
every pair of boxes in an image: each box is listed under the grid cells it
covers, boxes meet only inside shared cells, and a pair is reported from the
one cell holding the top-left corner of its intersection, so it appears once.
Greedy suppression is sequential within an image, so it runs per image in
``applyInPandas``; images are independent and spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

IMAGE_HEIGHT = 720.0
IMAGE_WIDTH = 1280.0
SCORE_THRESHOLD = 0.6
IOU_THRESHOLD = 0.5
MAX_BOXES = 10
GRID = 8
FRAMES_PER_SECOND = 25

BOX_COLUMNS = ["image_id", "anchor", "class_id", "score", "y1", "x1", "y2", "x2"]


def filter_boxes(det: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    scores = F.transform("class_probs", lambda p: F.col("confidence") * p)
    best = F.array_max(scores)
    s = det.select("image_id", "anchor", scores.alias("__s"), "box").withColumn("score", F.array_max("__s"))
    s = s.withColumn("class_id", (F.array_position("__s", F.col("score")) - 1).cast("int"))
    s = s.filter(F.col("score") >= threshold)
    x, y, w, h = (F.col("box")[i] for i in range(4))
    return s.select("image_id", "anchor", "class_id", "score",
                    ((y - h / 2) * IMAGE_HEIGHT).alias("y1"), ((x - w / 2) * IMAGE_WIDTH).alias("x1"),
                    ((y + h / 2) * IMAGE_HEIGHT).alias("y2"), ((x + w / 2) * IMAGE_WIDTH).alias("x2"))


def detection_filter_boxes(spark: SparkSession, base: str) -> DataFrame:
    return filter_boxes(read_table(spark, base, "detections"))


def _cell(v: Column, size: float) -> Column:
    return F.least(F.greatest(F.floor(v / F.lit(size)), F.lit(0)), F.lit(GRID - 1)).cast("int")


def iou_pairs(boxes: DataFrame) -> DataFrame:
    """Pairs (anchor_a < anchor_b) of boxes in one image with positive intersection, and their IoU."""
    cw, ch = IMAGE_WIDTH / GRID, IMAGE_HEIGHT / GRID
    cells = boxes.select(
        "image_id", "anchor", "x1", "y1", "x2", "y2",
        F.explode(F.flatten(F.transform(F.sequence(_cell(F.col("x1"), cw), _cell(F.col("x2"), cw)),
                                        lambda cx: F.transform(F.sequence(_cell(F.col("y1"), ch),
                                                                          _cell(F.col("y2"), ch)),
                                                               lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))))))
        .alias("cell"))
    a = cells.select(*[F.col(c).alias(f"{c}_a") for c in ["anchor", "x1", "y1", "x2", "y2"]], "image_id", "cell")
    b = cells.select(*[F.col(c).alias(f"{c}_b") for c in ["anchor", "x1", "y1", "x2", "y2"]], "image_id", "cell")
    p = a.join(b, ["image_id", "cell"]).filter(F.col("anchor_a") < F.col("anchor_b"))
    ix1 = F.greatest("x1_a", "x1_b")
    iy1 = F.greatest("y1_a", "y1_b")
    canonical = (F.col("cell.cx") == _cell(ix1, cw)) & (F.col("cell.cy") == _cell(iy1, ch))
    iw = F.least("x2_a", "x2_b") - ix1
    ih = F.least("y2_a", "y2_b") - iy1
    p = p.filter(canonical & (iw > 0) & (ih > 0))
    inter = iw * ih
    union = (F.col("x2_a") - F.col("x1_a")) * (F.col("y2_a") - F.col("y1_a")) + \
        (F.col("x2_b") - F.col("x1_b")) * (F.col("y2_b") - F.col("y1_b")) - inter
    iou = F.when(union != 0, inter / union).otherwise(F.lit(0.0))
    return p.select("image_id", "anchor_a", "anchor_b", iou.alias("iou")).filter(F.col("iou") > 0)


def detection_iou_pairs(spark: SparkSession, base: str) -> DataFrame:
    return iou_pairs(filter_boxes(read_table(spark, base, "detections")))


def _iou(a, b) -> float:
    iw = min(a[3], b[3]) - max(a[1], b[1])
    ih = min(a[2], b[2]) - max(a[0], b[0])
    inter = max(0.0, iw) * max(0.0, ih)
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union != 0 else 0.0


def _nms_image(pdf: pd.DataFrame, max_boxes: int, threshold: float) -> pd.DataFrame:
    pdf = pdf.sort_values(["score", "anchor"], ascending=[False, True], kind="mergesort")
    coords = pdf[["y1", "x1", "y2", "x2"]].to_numpy(dtype=float)
    kept: list[int] = []
    for i in range(len(pdf)):
        if len(kept) >= max_boxes:
            break
        if all(_iou(coords[i], coords[j]) <= threshold for j in kept):
            kept.append(i)
    out = pdf.iloc[kept].copy()
    out["keep_rank"] = np.arange(1, len(kept) + 1, dtype=np.int32)
    return out[BOX_COLUMNS + ["keep_rank"]]


def nms(boxes: DataFrame, max_boxes: int = MAX_BOXES, threshold: float = IOU_THRESHOLD) -> DataFrame:
    schema = "image_id bigint, anchor int, class_id int, score double, y1 double, x1 double, y2 double, " \
             "x2 double, keep_rank int"
    return boxes.groupBy("image_id").applyInPandas(lambda p: _nms_image(p, max_boxes, threshold), schema)


def detection_nms(spark: SparkSession, base: str) -> DataFrame:
    return nms(filter_boxes(read_table(spark, base, "detections")))


def camera_screen_time(spark: SparkSession, base: str, fps: int = FRAMES_PER_SECOND) -> DataFrame:
    """Seconds on screen per camera and class: sampled frames (one per second) showing the class."""
    det = read_table(spark, base, "detections").filter(F.col("frame_no") % fps == 0)
    frames = det.select("image_id", "camera", "frame_no").distinct()
    kept = nms(filter_boxes(det)).select("image_id", "class_id").distinct()
    on = frames.join(kept, "image_id").select("camera", "frame_no", "class_id").distinct()
    return on.groupBy("camera", "class_id").agg(F.count(F.lit(1)).alias("seconds"))
