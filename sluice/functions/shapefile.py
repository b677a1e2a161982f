"""ESRI shapefiles and dBASE tables, as far as staging needs them.

Polygon, line and point records (Z and M values are ignored) become
little-endian WKB with coordinates unchanged: polygons whose rings are the
record's parts in stored order, multi-line strings with one line per part, and
points. Each dBASE record becomes a map of field name to text value with blanks
trimmed. The writers make layers of the same kinds. Runs inside executor tasks.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

NULL_SHAPE = 0
# Shape types of each kind of layer: plain, with Z and with M values.
KINDS = {"polygon": (5, 15, 25), "line": (3, 13, 23), "point": (1, 11, 21)}
WKB_POINT, WKB_LINE, WKB_POLYGON, WKB_LINES = 1, 2, 3, 5

Part = list[tuple[float, float]]


def _points(part: Part) -> bytes:
    return struct.pack("<I", len(part)) + b"".join(struct.pack("<dd", x, y) for x, y in part)


def _wkb(kind: str, parts: list[Part]) -> bytes:
    if kind == "point":
        return struct.pack("<BIdd", 1, WKB_POINT, *parts[0][0])
    if kind == "polygon":
        return struct.pack("<BII", 1, WKB_POLYGON, len(parts)) + b"".join(map(_points, parts))
    return struct.pack("<BII", 1, WKB_LINES, len(parts)) + b"".join(struct.pack("<BI", 1, WKB_LINE) + _points(p) for p in parts)


def read_shp(data: bytes, kind: str = "polygon") -> list[bytes | None]:
    """WKB of each record in file order; None for null shapes.

    Raises ValueError on a malformed file or a layer of another kind.
    """
    if len(data) < 100 or struct.unpack(">i", data[0:4])[0] != 9994:
        raise ValueError("not a shapefile")
    file_type = struct.unpack("<i", data[32:36])[0]
    if file_type not in KINDS[kind] and file_type != NULL_SHAPE:
        raise ValueError(f"shape type {file_type} is not a {kind} layer")
    end = min(len(data), struct.unpack(">i", data[24:28])[0] * 2)
    pos, shapes = 100, []
    while pos + 8 <= end:
        length = struct.unpack(">i", data[pos + 4:pos + 8])[0] * 2
        body = data[pos + 8:pos + 8 + length]
        if len(body) < 4 or length < 4:
            raise ValueError("truncated record")
        shape_type = struct.unpack("<i", body[0:4])[0]
        if shape_type == NULL_SHAPE:
            shapes.append(None)
        elif shape_type not in KINDS[kind]:
            raise ValueError(f"record of shape type {shape_type}")
        elif kind == "point":
            shapes.append(_wkb(kind, [[struct.unpack("<dd", body[4:20])]]))
        else:
            n_parts, n_points = struct.unpack("<ii", body[36:44])
            bounds = [*struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]), n_points]
            start = 44 + 4 * n_parts
            flat = struct.unpack(f"<{2 * n_points}d", body[start:start + 16 * n_points])
            points = list(zip(flat[0::2], flat[1::2]))
            shapes.append(_wkb(kind, [points[a:b] for a, b in zip(bounds, bounds[1:])]))
        pos += 8 + length
    return shapes


def write_shp(kind: str, shapes: Sequence[list[Part]]) -> bytes:
    """A shapefile with one record per shape, given as its parts; shapes without points are null shapes."""
    records, shape_type = [], KINDS[kind][0]
    for number, parts in enumerate(shapes, start=1):
        points = [p for part in parts for p in part]
        if not points:
            body = struct.pack("<i", NULL_SHAPE)
        elif kind == "point":
            body = struct.pack("<idd", shape_type, *points[0])
        else:
            xs, ys = zip(*points)
            starts = np.cumsum([0] + [len(part) for part in parts[:-1]]).astype("<i4")
            body = (struct.pack("<i4d2i", shape_type, min(xs), min(ys), max(xs), max(ys), len(parts), len(points))
                    + starts.tobytes() + np.array(points, "<f8").tobytes())
        records.append(struct.pack(">2i", number, len(body) // 2) + body)
    data, every = b"".join(records), [p for parts in shapes for part in parts for p in part]
    box = (*np.min(every, axis=0), *np.max(every, axis=0)) if every else (0.0,) * 4
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(data)) // 2) + struct.pack("<2i8d", 1000, shape_type, *box, 0, 0, 0, 0) + data)


def write_dbf(rows: Sequence[dict[str, str]]) -> bytes:
    """A dBASE table of text fields: names of up to 10 bytes, values of up to 254."""
    names = list(dict.fromkeys(name for row in rows for name in row))
    cells = [[row.get(name, "").encode() for name in names] for row in rows]
    widths = [max([1, *(len(row[i]) for row in cells)]) for i in range(len(names))]
    if max(widths, default=0) > 254 or any(len(name.encode()) > 10 for name in names):
        raise ValueError("a name or value is too long for dBASE")
    header = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), 33 + 32 * len(names), 1 + sum(widths))
    header += b"".join(name.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([width, 0]) + bytes(14) for name, width in zip(names, widths))
    return header + b"\r" + b"".join(b" " + b"".join(c.ljust(w) for c, w in zip(row, widths)) for row in cells) + b"\x1a"


def _text(raw: bytes) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def read_dbf(data: bytes) -> list[dict[str, str]]:
    """One ``{field: value}`` per record, values with surrounding blanks trimmed."""
    if len(data) < 32:
        raise ValueError("not a dBASE file")
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    if record_len == 0 or len(data) < header_len + n_records * record_len:
        raise ValueError("the dBASE file is shorter than its header says")
    fields, pos = [], 32
    while pos + 32 <= header_len and data[pos] != 0x0D:
        name = _text(data[pos:pos + 11].split(b"\x00", 1)[0]).strip()
        fields.append((name, data[pos + 16]))
        pos += 32
    rows = []
    for i in range(n_records):
        start = header_len + i * record_len
        rec = data[start:start + record_len]
        if len(rec) < record_len:
            raise ValueError("truncated dBASE record")
        offset, row = 1, {}
        for name, width in fields:
            row[name] = _text(rec[offset:offset + width]).strip()
            offset += width
        rows.append(row)
    return rows


def polygon_rings(wkb: bytes) -> list[Part]:
    """Rings of a little-endian WKB polygon."""
    pos, rings = 9, []
    for _ in range(struct.unpack("<I", wkb[5:9])[0]):
        n = struct.unpack("<I", wkb[pos:pos + 4])[0]
        flat = struct.unpack(f"<{2 * n}d", wkb[pos + 4:pos + 4 + 16 * n])
        rings.append(list(zip(flat[0::2], flat[1::2])))
        pos += 4 + 16 * n
    return rings


def wkb_points(wkb: bytes) -> Part:
    """All vertices of a little-endian WKB polygon."""
    return [p for ring in polygon_rings(wkb) for p in ring]


def has_broken_ring(wkb: bytes) -> bool:
    """Whether a ring has fewer than four points or does not end where it starts."""
    return any(len(ring) < 4 or ring[0] != ring[-1] for ring in polygon_rings(wkb))
