"""PNG reading at every colour type, bit depth, filter and interlacing, against a plain encoder."""

import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from riskloom.functions import png
from riskloom.operators import images


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def packed(line, depth):
    """Samples of one line as bytes, highest bits first."""
    if depth == 16:
        return b"".join(struct.pack(">H", int(v) * 257) for v in line)
    bits = "".join(f"{int(v):0{depth}b}" for v in line)
    return int(bits.ljust(-(-len(bits) // 8) * 8, "0"), 2).to_bytes(-(-len(bits) // 8), "big")


def filtered(line, above, kind, bpp):
    out = [kind]
    for x, value in enumerate(line):
        a = line[x - bpp] if x >= bpp else 0
        b = above[x]
        c = above[x - bpp] if x >= bpp else 0
        nearest = min((a, b, c), key=lambda v: abs(a + b - c - v))
        out.append((value - [0, a, b, (a + b) // 2, nearest][kind]) % 256)
    return bytes(out)


def encode(samples, color_type, depth, interlaced, palette=None):
    height, width, channels = samples.shape
    raw = b""
    for x, y, dx, dy in png.INTERLACED if interlaced else png.WHOLE:
        part = samples[y::dy, x::dx]
        above = None
        for number, row in enumerate(part if part.size else []):
            line = packed(row.ravel(), depth)
            raw += filtered(line, above or bytes(len(line)), number % 5, max(1, channels * depth // 8))
            above = line
    head = struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, int(interlaced))
    colours = chunk(b"PLTE", palette.tobytes()) if palette is not None else b""
    return png.SIGNATURE + chunk(b"IHDR", head) + colours + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("color_type,depth", [(c, d) for c, depths in png.DEPTHS.items() for d in depths])
@pytest.mark.parametrize("size", [(1, 1), (7, 11), (3, 2)])
def test_every_format(color_type, depth, interlaced, size):
    draw = np.random.default_rng(depth)
    samples = draw.integers(0, 1 << min(depth, 8), (*size, png.CHANNELS[color_type]))
    palette = draw.integers(0, 256, (256, 3)).astype(np.uint8) if color_type == 3 else None
    pixels, info = png.decode(encode(samples, color_type, depth, interlaced, palette))
    expected = palette[samples[:, :, 0]] if color_type == 3 else samples * (255 // ((1 << min(depth, 8)) - 1))
    assert (pixels == expected).all() and (info["height"], info["width"]) == size


def test_broken_files_are_reported():
    """The files are damaged on purpose."""
    good = encode(np.ones((4, 4, 1), int), 0, 8, False)
    short_head = png.SIGNATURE + chunk(b"IHDR", b"\0\0") + chunk(b"IEND", b"")
    odd_palette = png.SIGNATURE + chunk(b"PLTE", b"\0\0\0\0") + chunk(b"IEND", b"")
    found = images.png_info.func(pd.Series([good, good[:-9], b"", None, short_head, odd_palette, good[:50] + b"\0" + good[51:]]))
    assert found["problem"].isna().tolist() == [True] + [False] * 6
