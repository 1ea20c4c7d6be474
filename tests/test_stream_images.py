"""Assessment stream across stops and restarts, and the image operators."""

import datetime as dt
import json
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.functions import png
from riskloom.operators import images, models
from riskloom.schemas import FEATURES


def _bundle(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(200):
        x = [float(v) for v in rng.normal(size=len(FEATURES))]
        rows.append((i, int(x[4] > 0), *x))
    df = spark.createDataFrame(rows, ["id", "label", *FEATURES])
    scaler = models.FeatureScaler.fit(df, FEATURES)
    model = models.fit_pipeline(scaler.transform(df), models.logistic(1.0, "l2", 200))
    return models.ModelBundle(model, scaler, 0.5)


def _requests(spark):
    # Scoring requests made up for the test: valid, retried, late and malformed bodies.
    body = {"age_years": 50, "gender": 1, "height": 170, "weight": 70.0, "ap_hi": 125,
            "ap_lo": 80, "cholesterol": 2, "gluc": 1, "smoke": 0, "alco": 0, "active": 1,
            "bmi": 24.2, "bp_category": "Elevated"}
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(40):
        b = json.dumps({**body, "ap_hi": 100 + i}) if i % 9 else "{\"age_years\": 4"
        rows.append((i, "u1" if i % 2 else None, t0 + dt.timedelta(minutes=i), b))
    rows.append((5, None, t0 + dt.timedelta(minutes=5), rows[5][3]))
    rows.append((7, "u1", t0 - dt.timedelta(days=2), rows[7][3]))
    rows.append((50, "u1", t0, " {} "))
    return spark.createDataFrame(rows, "request_id long, user_id string, "
                                       "received_at timestamp_ntz, body string")


def _png(pixels: np.ndarray, color_type: int) -> bytes:
    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + pixels[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind, body):
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))

    header = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)
    return (png.SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def test_catalog_and_resize(spark):
    rng = np.random.default_rng(3)
    rgb = rng.integers(0, 256, size=(6, 5, 3))
    gray = rng.integers(0, 256, size=(4, 4, 1))
    good = _png(rgb, 2)
    files = [("/data/scans/train/b_class/x.PNG", good), ("/data/scans/test/a_class/y.png",
                                                         _png(gray, 0)),
             ("/data/scans/train/a_class/z.png", good[:-20]),
             ("/data/scans/train/a_class/notes.txt", b"hello")]
    df = spark.createDataFrame([(p, dt.datetime(2025, 1, 1), len(c), c) for p, c in files],
                               "path string, modification_time timestamp_ntz, length long, "
                               "content binary")
    catalog, skipped = images.catalog_images(df)
    rows = {r["path"]: r for r in catalog.collect()}
    assert set(rows) == {files[0][0], files[1][0]}
    assert rows[files[0][0]]["label"] == 1 and rows[files[1][0]]["label"] == 0
    assert (rows[files[0][0]]["width"], rows[files[0][0]]["height"],
            rows[files[0][0]]["channels"]) == (5, 6, 3)
    reasons = {r["path"]: r["reason"] for r in skipped.collect()}
    assert reasons == {files[2][0]: "unreadable", files[3][0]: "not an image"}
    tensors = {r["path"]: r["pixels"] for r in images.resize_images(catalog, df, 8).collect()}
    t = np.array(tensors[files[0][0]]).reshape(3, 8, 8)
    naive = np.zeros((3, 8, 8))
    for c in range(3):
        for oy in range(8):
            for ox in range(8):
                sy = min(max((oy + 0.5) * 6 / 8 - 0.5, 0), 5)
                sx = min(max((ox + 0.5) * 5 / 8 - 0.5, 0), 4)
                y0, x0 = int(sy), int(sx)
                y1, x1 = min(y0 + 1, 5), min(x0 + 1, 4)
                fy, fx = sy - y0, sx - x0
                top = rgb[y0, x0, c] * (1 - fx) + rgb[y0, x1, c] * fx
                bot = rgb[y1, x0, c] * (1 - fx) + rgb[y1, x1, c] * fx
                naive[c, oy, ox] = (top * (1 - fy) + bot * fy) / 255
    assert np.abs(t - naive).max() < 1e-5
    g = np.array(tensors[files[1][0]]).reshape(3, 8, 8)
    assert np.allclose(g[0], g[1]) and np.allclose(g[1], g[2])


def test_network_inference_matches_naive_loops(spark):
    shape = images.network_shape(side=12, channels=(3, 4, 5), dense=(6,), classes=3)
    net = images.random_network(shape, seed=1)
    rng = np.random.default_rng(2)
    x = rng.random((3, 3, 12, 12)).astype(np.float32)

    def naive(img):
        h = img.astype(np.float64)
        for w, b in net["convs"]:
            co, ci = w.shape[:2]
            out = np.zeros((co, h.shape[1] - 2, h.shape[2] - 2))
            for o in range(co):
                for i in range(out.shape[1]):
                    for j in range(out.shape[2]):
                        out[o, i, j] = (h[:, i:i + 3, j:j + 3] * w[o]).sum() + b[o]
            out = np.maximum(out, 0)
            p = np.zeros((co, out.shape[1] // 2, out.shape[2] // 2))
            for i in range(p.shape[1]):
                for j in range(p.shape[2]):
                    p[:, i, j] = out[:, 2 * i:2 * i + 2, 2 * j:2 * j + 2].max(axis=(1, 2))
            h = p
        v = h.ravel()
        for k, (w, b) in enumerate(net["dense"]):
            v = v @ w + b
            if k < len(net["dense"]) - 1:
                v = np.maximum(v, 0)
        e = np.exp(v - v.max())
        return e / e.sum()

    df = spark.createDataFrame([(i, x[i].ravel().tolist()) for i in range(3)],
                               "id int, pixels array<float>")
    rows = images.score_images(df, net, batch_size=2).orderBy("id").collect()
    for i, r in enumerate(rows):
        assert np.allclose(r["probs"], naive(x[i]), atol=1e-5)
        assert r["predicted"] == int(np.argmax(naive(x[i])))


def test_tensors_come_in_small_batches():
    data = _png(np.full((4, 4, 3), 255, np.uint8), 2)
    batch = pa.record_batch({"path": [str(i) for i in range(100)], "label": pa.array([0] * 100, pa.int32()), "content": [data] * 100})
    parts = list(images._tensors(8)(iter([batch])))
    assert max(part.num_rows for part in parts) <= images.TENSORS_HELD
    assert [p for part in parts for p in part.column("path").to_pylist()] == [str(i) for i in range(100)]
    assert parts[-1].column("pixels").to_pylist()[-1] == [1.0] * 192
