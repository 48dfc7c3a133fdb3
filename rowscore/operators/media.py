"""Image preparation: fit to a target size and sketch masks.

Images are ``struct<height:int, width:int, channels:int, data:binary>`` with
row-major 8-bit pixels.  Geometry is plain Column arithmetic; pixel work runs
in Arrow-batched NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

IMAGE_TYPE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def fit_geometry(w: Column, h: Column, target_w: int = 512, target_h: int = 512) -> Column:
    """Resize keeping aspect ratio, then the centred square crop.

    Landscape images take the target width, others the target height; the
    other side is truncated.  The crop is the centred square of side
    ``min(new_w, new_h)``.
    """
    new_w = F.when(w > h, F.lit(target_w)).otherwise(F.floor(w * target_h / h)).cast("int")
    new_h = F.when(w > h, F.floor(h * target_w / w)).otherwise(F.lit(target_h)).cast("int")
    side = F.least(new_w, new_h)
    return F.struct(
        new_w.alias("new_w"),
        new_h.alias("new_h"),
        side.alias("side"),
        F.floor((new_w - side) / 2).cast("int").alias("crop_x"),
        F.floor((new_h - side) / 2).cast("int").alias("crop_y"),
    )


# Images that are worked on and handed back to Spark together.  A batch may hold
# thousands of small files whose pixels don't fit in memory at once.
IMAGES_AT_ONCE = 32


def _few_at_once(batches: Iterator, work: Callable[..., pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``work`` over the columns of each batch, a few rows at a time."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for start in range(0, len(columns[0]), IMAGES_AT_ONCE):
            yield work(*[c.iloc[start:start + IMAGES_AT_ONCE] for c in columns])


def _resize_nearest(px: np.ndarray, new_h: int, new_w: int) -> np.ndarray:
    h, w = px.shape[:2]
    rows = (np.arange(new_h) * h // max(new_h, 1)).clip(0, h - 1)
    cols = (np.arange(new_w) * w // max(new_w, 1)).clip(0, w - 1)
    return px[rows][:, cols]


@pandas_udf(IMAGE_TYPE)
def _fit_pixels(batches: Iterator[tuple[pd.DataFrame, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
    yield from _few_at_once(batches, _fit_some)


def _fit_some(img: pd.DataFrame, geo: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (h, w, c, data), (nw, nh, side, x, y) in zip(img.itertuples(index=False), geo.itertuples(index=False)):
        if data is None or h is None or nw is None:
            out.append((None, None, None, None))
            continue
        px = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), int(c))
        px = _resize_nearest(px, int(nh), int(nw))[int(y):int(y) + int(side), int(x):int(x) + int(side)]
        out.append((int(side), int(side), int(c), px.tobytes()))
    return pd.DataFrame(out, columns=["height", "width", "channels", "data"])


def fit_images(df: DataFrame, image: str, target_w: int = 512, target_h: int = 512) -> DataFrame:
    """Add ``geometry`` (resize and crop numbers) and ``fitted`` (the cropped pixels)."""
    geo = fit_geometry(F.col(f"{image}.width"), F.col(f"{image}.height"), target_w, target_h)
    df = df.withColumn("geometry", geo)
    return df.withColumn("fitted", _fit_pixels(F.col(image), F.col("geometry")))


def sketch_mask(image: Column, threshold: int = 80) -> Column:
    """A '0'/'1' string per pixel, row-major: on when the smallest channel is below ``threshold``."""
    return _mask_udf(image, F.lit(threshold))


@pandas_udf(T.StringType())
def _mask_udf(img: pd.DataFrame, threshold: pd.Series) -> pd.Series:
    out = []
    for (h, w, c, data), t in zip(img.itertuples(index=False), threshold):
        if data is None or h is None:
            out.append(None)
            continue
        px = np.frombuffer(data, dtype=np.uint8).reshape(int(h) * int(w), int(c))
        on = px.min(axis=1) < t
        out.append("".join("1" if b else "0" for b in on))
    return pd.Series(out, dtype=object)


def decode_image_bytes(data: bytes) -> np.ndarray:
    """Pixels (height x width x channels, uint8) of an encoded image.

    Binary PGM and PPM are read here; other formats need Pillow, which is
    used when it is installed.
    """
    if data[:2] in (b"P5", b"P6"):
        fields, i = [], 2
        while len(fields) < 3:
            while i < len(data) and data[i:i + 1].isspace():
                i += 1
            if data[i:i + 1] == b"#":
                while i < len(data) and data[i:i + 1] not in (b"\n", b"\r"):
                    i += 1
                continue
            j = i
            while j < len(data) and not data[j:j + 1].isspace():
                j += 1
            fields.append(int(data[i:j]))
            i = j
        width, height, maxval = fields
        if maxval != 255:
            raise ValueError(f"unsupported sample range {maxval}")
        channels = 1 if data[:2] == b"P5" else 3
        raster = data[i + 1:i + 1 + width * height * channels]
        return np.frombuffer(raster, dtype=np.uint8).reshape(height, width, channels)
    try:
        import io

        from PIL import Image
    except ImportError as exc:
        raise ValueError("not a PGM or PPM image, and Pillow is not installed") from exc
    img = np.asarray(Image.open(io.BytesIO(data)).convert("RGB"), dtype=np.uint8)
    return img


def encode_png(px: np.ndarray) -> bytes:
    """PNG bytes of an 8-bit grey (h x w or h x w x 1) or RGB (h x w x 3) image."""
    import struct
    import zlib

    px = np.ascontiguousarray(px, dtype=np.uint8)
    if px.ndim == 2:
        px = px[:, :, None]
    h, w, c = px.shape
    colour = {1: 0, 3: 2}[c]
    raw = np.concatenate([np.zeros((h, 1), dtype=np.uint8), px.reshape(h, w * c)], axis=1).tobytes()

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, 1)) + chunk(b"IEND", b"")


@pandas_udf(T.StructType(IMAGE_TYPE.fields + [T.StructField("decode_error", T.StringType())]))
def _decode_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    yield from _few_at_once(batches, _decode_some)


def _decode_some(blobs: pd.Series) -> pd.DataFrame:
    out = []
    for b in blobs:
        if b is None:
            out.append((None, None, None, None, None))
            continue
        try:
            px = decode_image_bytes(bytes(b))
            out.append((px.shape[0], px.shape[1], px.shape[2], px.tobytes(), None))
        except Exception as exc:
            out.append((None, None, None, None, repr(exc)))
    return pd.DataFrame(out, columns=["height", "width", "channels", "data", "decode_error"])


def decode_images(df: DataFrame, content: str, image: str = "image") -> DataFrame:
    """Add ``image`` (pixels struct) decoded from the bytes in ``content``, and ``decode_error``."""
    d = df.withColumn("_d", _decode_udf(F.col(content)))
    return d.select(*df.columns, F.struct(*[F.col(f"_d.{f.name}") for f in IMAGE_TYPE.fields]).alias(image),
                    F.col("_d.decode_error").alias("decode_error"))
