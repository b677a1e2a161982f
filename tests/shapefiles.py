"""Writers of tiny polygon shapefiles and zips for tests (made-up geometry)."""

from __future__ import annotations

import io
import struct
import zipfile


def shp_bytes(polygons: list[list[list[tuple[float, float]]]]) -> bytes:
    """A polygon shapefile; each polygon is a list of rings of (x, y)."""
    records = []
    for n, rings in enumerate(polygons, start=1):
        pts = [p for ring in rings for p in ring]
        parts, k = [], 0
        for ring in rings:
            parts.append(k)
            k += len(ring)
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
        body += struct.pack(f"<{len(parts)}i", *parts)
        body += b"".join(struct.pack("<2d", x, y) for x, y in pts)
        records.append(struct.pack(">2i", n, len(body) // 2) + body)
    data = b"".join(records)
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(data)) // 2)
    header += struct.pack("<2i4d4d", 1000, 5, 0, 0, 0, 0, 0, 0, 0, 0)
    return header + data


def dbf_bytes(fields: list[tuple[str, int]], rows: list[list[str]]) -> bytes:
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(w for _, w in fields)
    out = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), header_len, record_len)
    for name, width in fields:
        out += name.encode().ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width, 0]) + b"\x00" * 14
    out += b"\x0d"
    for row in rows:
        out += b" " + b"".join(v.encode().ljust(w) for v, (_, w) in zip(row, fields))
    return out + b"\x1a"


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()
