"""Minimal PNG reading for image tables: header fields and 8-bit pixel decoding.

Used inside Arrow-batched UDFs.  Supports the PNG colour types (gray,
gray+alpha, RGB, RGBA, palette) at all their bit depths, interlaced or not,
with all five scanline filters.  A file that is truncated, fails its checksum or
does not inflate to the declared size is reported as unreadable.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bits per sample that each colour type allows.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# First column and row, and the steps between them, of each pass over the image.
WHOLE = [(0, 0, 1, 1)]
INTERLACED = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


class PngError(ValueError):
    pass


def read_chunks(data: bytes) -> dict:
    """Walk the chunks; return header fields, palette and the joined image data."""
    if not data.startswith(SIGNATURE):
        raise PngError("not a png")
    pos = len(SIGNATURE)
    header = None
    palette = None
    idat = []
    ended = False
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        crc_bytes = data[pos + 8 + length:pos + 12 + length]
        if len(body) != length or len(crc_bytes) != 4:
            raise PngError("truncated")
        if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", crc_bytes)[0]:
            raise PngError("bad checksum")
        if kind == b"IHDR":
            w, h, depth, ctype, _, _, interlace = struct.unpack(">IIBBBBB", body)
            header = {"width": w, "height": h, "depth": depth, "color_type": ctype,
                      "interlace": interlace}
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended:
        raise PngError("truncated")
    return {**header, "palette": palette, "data": b"".join(idat)}


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        kind = rows[y, 0]
        line = rows[y, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 2:
            cur = (line + prev) & 0xFF
        elif kind == 1:
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) & 0xFF).ravel()
        else:
            # Each byte needs the one before it; plain integers are the fastest way there.
            above, raw_line, cur = prev.tolist(), line.tolist(), [0] * stride
            for x in range(stride):
                a = cur[x - bpp] if x >= bpp else 0
                b = above[x]
                c = above[x - bpp] if x >= bpp else 0
                if kind == 3:
                    pred = (a + b) >> 1
                elif kind == 4:
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                else:
                    raise PngError("bad filter")
                cur[x] = (raw_line[x] + pred) & 0xFF
            cur = np.array(cur, dtype=np.int32)
        out[y] = cur
        prev = cur
    return out


def _passes(info: dict) -> list[tuple[slice, slice, int, int, int]]:
    """Rows and columns that each pass fills, its height and width, and the bytes of a line."""
    out = []
    bits = CHANNELS[info["color_type"]] * info["depth"]
    for x, y, dx, dy in INTERLACED if info["interlace"] else WHOLE:
        width, height = -(-(info["width"] - x) // dx), -(-(info["height"] - y) // dy)
        if width > 0 and height > 0:
            out.append((slice(y, None, dy), slice(x, None, dx), height, width, -(-width * bits // 8)))
    return out


def inflate_checked(data: bytes) -> tuple[np.ndarray, dict]:
    """Inflated scanlines and header after every completeness check; raises PngError."""
    info = read_chunks(data)
    if info["depth"] not in DEPTHS.get(info["color_type"], ()) or info["interlace"] > 1:
        raise PngError("unsupported pixel format")
    if info["color_type"] == 3 and info["palette"] is None:
        raise PngError("missing palette")
    try:
        raw = zlib.decompress(info["data"])
    except zlib.error as exc:
        raise PngError("corrupt image data") from exc
    scan, at = np.frombuffer(raw, dtype=np.uint8), 0
    for _, _, height, _, stride in _passes(info):
        size = height * (stride + 1)
        if len(scan) < at + size:
            raise PngError("truncated")
        if scan[at:at + size:stride + 1].max() > 4:
            raise PngError("bad filter")
        at += size
    if at != len(scan):
        raise PngError("truncated")
    return scan, info


def validate(data: bytes) -> dict:
    """Header of a complete, decodable PNG (no pixel reconstruction); raises PngError."""
    return inflate_checked(data)[1]


def _samples(lines: np.ndarray, depth: int, count: int) -> np.ndarray:
    """The first ``count`` samples of each line: 16-bit ones by their upper byte, small ones as they are."""
    if depth == 16:
        return lines[:, ::2]
    if depth == 8:
        return lines
    bits = np.unpackbits(lines, axis=1).reshape(len(lines), -1, depth)
    return (bits @ (1 << np.arange(depth)[::-1]))[:, :count]


def decode(data: bytes) -> tuple[np.ndarray, dict]:
    """Pixels as uint8 (height, width, samples) and the header; raises PngError."""
    scan, info = inflate_checked(data)
    kind, depth = info["color_type"], info["depth"]
    samples = CHANNELS[kind]
    img, at = np.zeros((info["height"], info["width"], samples), np.uint8), 0
    for rows, columns, height, width, stride in _passes(info):
        size = height * (stride + 1)
        lines = _unfilter(scan[at:at + size], height, stride, max(1, samples * depth // 8)).astype(np.uint8)
        img[rows, columns] = _samples(lines, depth, width * samples).reshape(height, width, samples)
        at += size
    if kind == 3:
        if len(img) and img.max() >= len(info["palette"]):
            raise PngError("colour outside the palette")
        return info["palette"][img[:, :, 0]], info
    return (img * (255 // ((1 << depth) - 1)) if depth < 8 else img).astype(np.uint8), info


def header_channels(info: dict) -> int:
    """Channels as reported in the catalogue: palette images count as RGB."""
    return 3 if info["color_type"] == 3 else CHANNELS[info["color_type"]]


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Gray repeated to three channels; alpha dropped."""
    c = img.shape[2]
    if c == 1:
        return np.repeat(img, 3, axis=2)
    if c == 2:
        return np.repeat(img[:, :, :1], 3, axis=2)
    return img[:, :, :3]


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres (edges clamped), float output."""
    h, w = img.shape[:2]
    ys = np.clip((np.arange(out_h) + 0.5) * (h / out_h) - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * (w / out_w) - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None]
    wx = (xs - x0)[None, :, None]
    f = img.astype(np.float64)
    top = f[y0][:, x0] * (1 - wx) + f[y0][:, x1] * wx
    bottom = f[y1][:, x0] * (1 - wx) + f[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy
