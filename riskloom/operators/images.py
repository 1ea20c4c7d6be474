"""Image tables: catalogue labelled scans and turn them into network-ready tensors.

Paths follow ``<root>/<split>/<class>/<file>``.  Header checks and decoding
run in Arrow-batched pandas UDFs; the class index is a dense rank over the
distinct class names (a table as small as the class list).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import png

_INFO = T.StructType([
    T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()), T.StructField("problem", T.StringType()),
])


@F.pandas_udf(_INFO)
def png_info(content: pd.Series) -> pd.DataFrame:
    """Width, height and channels of a fully decodable PNG, else the problem found."""
    out = {"width": [], "height": [], "channels": [], "problem": []}
    for data in content:
        try:
            if data is None:
                raise png.PngError("empty")
            info = png.validate(bytes(data))
            out["width"].append(info["width"])
            out["height"].append(info["height"])
            out["channels"].append(png.header_channels(info))
            out["problem"].append(None)
        except (ValueError, struct.error) as exc:
            for k in ("width", "height", "channels"):
                out[k].append(None)
            out["problem"].append(str(exc))
    return pd.DataFrame(out)


def _path_parts(path: str, root_marker: str) -> dict:
    rel = F.substring_index(F.col(path), root_marker, -1)
    parts = F.split(rel, "/")
    return {"split": F.try_element_at(parts, F.lit(1)), "class": F.try_element_at(parts, F.lit(2)),
            "file": F.try_element_at(parts, F.lit(-1)), "_depth": F.size(parts)}


def catalog_images(files: DataFrame, root_marker: str = "/data/scans/",
                   path: str = "path", content: str = "content") -> tuple[DataFrame, DataFrame]:
    """(images, skipped): one row per decodable PNG with split, class, label and size.

    Files not named ``*.png`` (any case) are skipped as 'not an image'; PNGs
    that do not decode completely as 'unreadable'.
    """
    d = files.withColumns(_path_parts(path, root_marker))
    named_png = F.lower(F.col("file")).endswith(".png") & (F.col("_depth") >= 3)
    d = d.withColumn("_is_png", named_png)
    d = d.withColumn("_info", F.when(F.col("_is_png"), png_info(F.col(content))))
    ok = F.col("_is_png") & F.col("_info.problem").isNull()
    d = d.withColumn("_ok", ok).drop(content).cache()
    images = d.where("_ok")
    classes = images.select("class").distinct()
    # One row per class name: a bounded window.
    classes = classes.withColumn("label", (F.dense_rank().over(Window.orderBy("class")) - 1)
                                 .cast("int"))
    catalog = images.join(classes, "class").select(
        F.col(path).alias("path"), "split", "class", "label",
        F.col("_info.width").alias("width"), F.col("_info.height").alias("height"),
        F.col("_info.channels").alias("channels"), F.col("length"))
    skipped = d.where(~F.col("_ok")).select(
        F.col(path).alias("path"),
        F.when(~F.col("_is_png"), F.lit("not an image")).otherwise(F.lit("unreadable"))
        .alias("reason"), F.col("_info.problem").alias("detail"))
    return catalog, skipped


def duplicate_images(images: DataFrame, files: DataFrame) -> DataFrame:
    """Catalogued images whose bytes (by SHA-256) another one has too, and whether copies cross splits or classes."""
    hashed = images.select("path", "split", "class").join(
        files.select("path", F.sha2("content", 256).alias("digest")), "path")
    groups = hashed.groupBy("digest").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"),
        (F.min("split") != F.max("split")).alias("crosses_split"),
        (F.min("class") != F.max("class")).alias("crosses_class")).where("copies > 1")
    return hashed.select("path", "digest").join(groups, "digest").drop("digest")


# Tensors that a worker hands over at once; one of 3·128·128 floats takes 0.2 MB.
TENSORS_HELD = 32


def resize_tensor(data: bytes, size: int) -> np.ndarray:
    img, _ = png.decode(data)
    rgb = png.to_rgb(img)
    out = png.resize_bilinear(rgb, size, size) / 255.0
    return np.transpose(out, (2, 0, 1)).astype(np.float32).ravel()


def _tensors(size: int):
    """Few tensors at a time, however many images come together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TENSORS_HELD):
                part = batch.slice(begin, TENSORS_HELD)
                pixels = [resize_tensor(data.as_py(), size) for data in part.column("content")]
                ends = np.arange(len(pixels) + 1, dtype=np.int32) * (3 * size * size)
                yield pa.record_batch({"path": part.column("path"), "label": part.column("label"),
                                       "pixels": pa.ListArray.from_arrays(ends, np.concatenate(pixels))})
    return run


def resize_images(images: DataFrame, files: DataFrame, size: int = 128) -> DataFrame:
    """Channel-first RGB tensors (3·size·size floats in [0,1]) of catalogued images."""
    joined = images.select("path", "label").join(files.select("path", "content"), "path")
    return joined.mapInArrow(_tensors(size), "path string, label int, pixels array<float>")


# ------------------------------------------------------------- inference

def network_shape(side: int = 128, channels: tuple = (3, 64, 128, 256, 512, 512),
                  dense: tuple = (768, 512), classes: int = 9) -> dict:
    """Layer shapes of the scan classifier: blocks of unpadded 3×3 convolution, ReLU and
    2×2 max-pooling, then dense layers (ReLU between) to the class scores."""
    s = side
    for _ in channels[1:]:
        s = (s - 2) // 2
    flat = channels[-1] * s * s
    return {"channels": list(channels), "dense": [flat, *dense, classes], "side": side}


def random_network(shape: dict, seed: int = 0) -> dict:
    """A seeded network of the given shape (He-scaled weights), for tests and dry runs."""
    rng = np.random.default_rng(seed)
    ch = shape["channels"]
    convs = [(rng.normal(0, np.sqrt(2 / (ci * 9)), (co, ci, 3, 3)).astype(np.float32),
              np.zeros(co, np.float32)) for ci, co in zip(ch[:-1], ch[1:])]
    d = shape["dense"]
    dense = [(rng.normal(0, np.sqrt(2 / a), (a, b)).astype(np.float32), np.zeros(b, np.float32))
             for a, b in zip(d[:-1], d[1:])]
    return {"side": shape["side"], "convs": convs, "dense": dense}


def forward(net: dict, x: np.ndarray) -> np.ndarray:
    """Class probabilities for a batch (batch, 3, side, side) of tensors in [0, 1]."""
    from numpy.lib.stride_tricks import sliding_window_view

    h = x.astype(np.float32)
    for w, b in net["convs"]:
        win = sliding_window_view(h, (3, 3), axis=(2, 3))
        h = np.einsum("bihwkl,oikl->bohw", win, w, optimize=True) + b[None, :, None, None]
        h = np.maximum(h, 0.0)
        n, c, hh, ww = h.shape
        h = h[:, :, :hh // 2 * 2, :ww // 2 * 2].reshape(n, c, hh // 2, 2, ww // 2, 2).max((3, 5))
    h = h.reshape(len(h), -1)
    for i, (w, b) in enumerate(net["dense"]):
        h = h @ w + b
        if i < len(net["dense"]) - 1:
            h = np.maximum(h, 0.0)
    z = h - h.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def score_images(tensors: DataFrame, net: dict, pixels: str = "pixels",
                 batch_size: int = 16) -> DataFrame:
    """Batch inference of a supplied network over an image-tensor table.

    Adds ``probs`` (one value per class) and ``predicted`` (index of the largest,
    smallest on ties).  Batches move through Arrow into NumPy; the weights
    travel with the function, loaded once per Python worker.
    """
    from pyspark.ml.functions import predict_batch_udf

    side = net["side"]

    def make_predict_fn():
        def predict(batch):
            return forward(net, batch.reshape(len(batch), 3, side, side))
        return predict

    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                            batch_size=batch_size, input_tensor_shapes=[[3 * side * side]])
    out = tensors.withColumn("probs", udf(F.col(pixels)))
    m = F.array_max("probs")
    return out.withColumn("predicted", (F.array_position("probs", m) - 1).cast("int"))
