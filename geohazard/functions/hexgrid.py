"""Vectorised H3 hexagonal-grid arithmetic in NumPy.

The hazard tables index every event and population pixel on the H3 grid
(resolution 7 for exposure, resolution 5 as a coarse key) and expand each
severe event into the ring disk of cells around it.  Spark has no H3
functions, so this module implements the three operations the jobs need:

* ``latlng_to_cell``   - point to cell id (H3 index as int64)
* ``grid_disk``        - all cells within ``k`` grid steps, with their distance
* ``cell_to_hex``      - 15-digit lower-case hexadecimal text of an id

Everything works on whole NumPy arrays so that Spark can call it once per
Arrow batch (``mapInArrow``) on the executors.

The grid is the gnomonic projection of the 20 faces of an icosahedron,
aperture-7 hexagons, alternating Class II / Class III orientation.  Only two
small constant tables are stated (the face centres and the azimuth of each
face's i-axis).  Everything else - the 122 base cells, their numbering, the
face-to-face unfolding transforms and the base-cell rotations - is derived
from that geometry when the module is imported (a few milliseconds).
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# Icosahedron face centres of the H3 grid, (latitude, longitude) in radians,
# faces 0..19.
FACE_CENTER_GEO = np.array([
    [0.803582649718989942, 1.248397419617396099],
    [1.307747883455638156, 2.536945009877921159],
    [1.054751253523952054, -1.347517358900396623],
    [0.600191595538186799, -0.450603909469755746],
    [0.491715428198773866, 0.401988202911306943],
    [0.172745327415618701, 1.678146885280433686],
    [0.605929321571350690, 2.953923329812411617],
    [0.427370518328979641, -1.888876200336285401],
    [-0.079066118549212831, -0.733429513380867741],
    [-0.230961644455383637, 0.506495587332349035],
    [0.079066118549212831, 2.408163140208925497],
    [0.230961644455383637, -2.635097066257444203],
    [-0.172745327415618701, -1.463445768309359553],
    [-0.605929321571350690, -0.187669323777381622],
    [-0.427370518328979641, 1.252716453253507838],
    [-0.600191595538186799, 2.690988744120037492],
    [-0.491715428198773866, -2.739604450678486295],
    [-1.054751253523952054, 1.794075294689396615],
    [-1.307747883455638156, -0.604647643711872080],
    [-0.803582649718989942, -1.893195233972397139],
])

# Azimuth in radians from each face centre to the face's Class II i-axis,
# faces 0..19 (the j- and k-axes follow at -120 and -240 degrees).
FACE_AXIS_AZ = np.array([
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055,
    0.430469363979999913, 6.130269123335111400, 2.692877706530642877,
    2.982963003477243874, 3.532912002790141181, 3.494305004259568154,
    3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535,
    2.711123289609793325, 3.294508837434268316, 2.361378999196363184,
    3.664438879055192436, 3.804819692245439833,
])

# Grid constants: gnomonic length of a resolution-0 unit, the rotation
# between Class II and Class III grids, sqrt(7), 1/sin(60 degrees).
RES0_U_GNOMONIC = 0.38196601125010500003
AP7_ROT_RADS = 0.333473172251832115336090755351601070065900389
SQRT7 = 2.6457513110645905905016157536392604257102
RSIN60 = 1.1547005383792515290182975610039149112953
SQRT3_2 = 0.8660254037844386467637231707529361834714
EPSILON = 1e-16
TWO_PI = 2.0 * math.pi

MAX_RES = 15
NUM_BASE_CELLS = 122
INVALID_DIGIT = 7
K_DIGIT = 1
IK_DIGIT = 5
I_DIGIT = 4

# Digit -> digit after a 60 degree rotation (digit 0 is the centre).
ROT_CCW = np.array([0, 5, 3, 1, 6, 4, 2, 7], dtype=np.int64)
ROT_CW = np.array([0, 3, 6, 2, 5, 1, 4, 7], dtype=np.int64)
# Unit ijk vector of each direction digit.
UNIT_IJK = np.array([[0, 0, 0], [0, 0, 1], [0, 1, 0], [0, 1, 1],
                     [1, 0, 0], [1, 0, 1], [1, 1, 0]], dtype=np.int64)


# --------------------------------------------------------------------------
# ijk lattice arithmetic on (n, 3) int64 arrays
# --------------------------------------------------------------------------

def _normalize(ijk: np.ndarray) -> np.ndarray:
    """Canonical ijk: non-negative with at least one zero component."""
    m = np.minimum(np.minimum(ijk[..., 0], ijk[..., 1]), ijk[..., 2])
    return ijk - m[..., None]


def _round_div7(num: np.ndarray) -> np.ndarray:
    # round(num / 7); num / 7 is never exactly half-way
    return np.floor_divide(2 * num + 7, 14)


def _up_ap7(ijk):
    i = ijk[..., 0] - ijk[..., 2]
    j = ijk[..., 1] - ijk[..., 2]
    out = np.stack([_round_div7(3 * i - j), _round_div7(i + 2 * j), np.zeros_like(i)], -1)
    return _normalize(out)


def _up_ap7r(ijk):
    i = ijk[..., 0] - ijk[..., 2]
    j = ijk[..., 1] - ijk[..., 2]
    out = np.stack([_round_div7(2 * i + j), _round_div7(3 * j - i), np.zeros_like(i)], -1)
    return _normalize(out)


def _down_ap7(ijk):
    i, j, k = ijk[..., 0], ijk[..., 1], ijk[..., 2]
    return _normalize(np.stack([3 * i + j, 3 * j + k, i + 3 * k], -1))


def _down_ap7r(ijk):
    i, j, k = ijk[..., 0], ijk[..., 1], ijk[..., 2]
    return _normalize(np.stack([3 * i + k, i + 3 * j, j + 3 * k], -1))


def _rotate_ccw(ijk):
    i, j, k = ijk[..., 0], ijk[..., 1], ijk[..., 2]
    return _normalize(np.stack([i + k, i + j, j + k], -1))


def _rotate_cw(ijk):
    i, j, k = ijk[..., 0], ijk[..., 1], ijk[..., 2]
    return _normalize(np.stack([i + j, j + k, i + k], -1))


def _ijk_distance(a, b):
    d = _normalize(a - b)
    i, j, k = d[..., 0], d[..., 1], d[..., 2]
    # after normalisation one component is 0; distance is max of |i - k| etc.
    ii, jj = i - k, j - k
    return np.maximum(np.maximum(np.abs(ii), np.abs(jj)), np.abs(ii - jj))


def _ijk_to_hex2d(ijk):
    i = (ijk[..., 0] - ijk[..., 2]).astype(np.float64)
    j = (ijk[..., 1] - ijk[..., 2]).astype(np.float64)
    return i - 0.5 * j, j * SQRT3_2


def _hex2d_to_ijk(x, y):
    a1 = np.abs(x)
    a2 = np.abs(y)
    x2 = a2 * RSIN60
    x1 = a1 + x2 / 2.0
    m1 = np.trunc(x1)
    m2 = np.trunc(x2)
    r1 = x1 - m1
    r2 = x2 - m2
    m1 = m1.astype(np.int64)
    m2 = m2.astype(np.int64)

    lo = r1 < 0.5
    lo_a = lo & (r1 < 1.0 / 3.0)
    lo_b = lo & ~(r1 < 1.0 / 3.0)
    hi_a = ~lo & (r1 < 2.0 / 3.0)
    hi_b = ~lo & ~(r1 < 2.0 / 3.0)

    i = np.where(lo_a, m1, 0)
    j = np.where(lo_a, np.where(r2 < (1.0 + r1) / 2.0, m2, m2 + 1), 0)

    j_b = np.where(r2 < (1.0 - r1), m2, m2 + 1)
    i_lo_b = np.where(((1.0 - r1) <= r2) & (r2 < 2.0 * r1), m1 + 1, m1)
    i = np.where(lo_b, i_lo_b, i)
    j = np.where(lo_b | hi_a, j_b, j)

    i_hi_a = np.where(((2.0 * r1 - 1.0) < r2) & (r2 < (1.0 - r1)), m1, m1 + 1)
    i = np.where(hi_a, i_hi_a, i)

    i = np.where(hi_b, m1 + 1, i)
    j = np.where(hi_b, np.where(r2 < r1 / 2.0, m2, m2 + 1), j)

    # fold across the axes
    neg_x = x < 0.0
    even = (j % 2) == 0
    i_even = i - 2 * (i - j // 2)
    i_odd = i - (2 * (i - (j + 1) // 2) + 1)
    i = np.where(neg_x, np.where(even, i_even, i_odd), i)
    neg_y = y < 0.0
    i = np.where(neg_y, i - (2 * j + 1) // 2, i)
    j = np.where(neg_y, -j, j)
    return _normalize(np.stack([i, j, np.zeros_like(i)], -1))


# --------------------------------------------------------------------------
# sphere <-> face plane
# --------------------------------------------------------------------------

def _pos_angle(a):
    t = np.where(a < 0.0, a + TWO_PI, a)
    return np.where(a >= TWO_PI, t - TWO_PI, t)


def _unit_vec(lat, lng):
    c = np.cos(lat)
    return np.stack([c * np.cos(lng), c * np.sin(lng), np.sin(lat)], -1)


_FACE_XYZ = _unit_vec(FACE_CENTER_GEO[:, 0], FACE_CENTER_GEO[:, 1])


def _closest_face(lat, lng):
    """Face whose centre is nearest (first one on a tie) and the squared
    distance to it."""
    c = np.cos(lat)
    x, y, z = c * np.cos(lng), c * np.sin(lng), np.sin(lat)
    d = np.empty((len(x), 20))
    for f in range(20):
        fx, fy, fz = _FACE_XYZ[f]
        d[:, f] = ((x - fx) ** 2 + (y - fy) ** 2) + (z - fz) ** 2
    face = np.argmin(d, axis=1)
    return face, d[np.arange(len(face)), face]


def _geo_to_hex2d(lat, lng, res, face=None):
    """Face and hex2d position of points (radians) at resolution ``res``."""
    if face is None:
        face, sqd = _closest_face(lat, lng)
    else:
        v = _unit_vec(lat, lng)
        sqd = ((v - _FACE_XYZ[face]) ** 2).sum(-1)
    r = np.arccos(np.clip(1.0 - sqd / 2.0, -1.0, 1.0))
    flat = FACE_CENTER_GEO[face, 0]
    flng = FACE_CENTER_GEO[face, 1]
    az = np.arctan2(np.cos(lat) * np.sin(lng - flng),
                    np.cos(flat) * np.sin(lat) - np.sin(flat) * np.cos(lat) * np.cos(lng - flng))
    theta = _pos_angle(FACE_AXIS_AZ[face] - _pos_angle(az))
    if res % 2 == 1:
        theta = _pos_angle(theta - AP7_ROT_RADS)
    rr = np.tan(r) / RES0_U_GNOMONIC
    for _ in range(res):
        rr = rr * SQRT7
    tiny = r < EPSILON
    x = np.where(tiny, 0.0, rr * np.cos(theta))
    y = np.where(tiny, 0.0, rr * np.sin(theta))
    return face, x, y


def _hex2d_to_geo(x, y, face, res, substrate=False):
    r = np.hypot(x, y)
    theta = np.arctan2(y, x)
    for _ in range(res):
        r = r / SQRT7
    if substrate:
        r = r / 3.0
        if res % 2 == 1:
            r = r / SQRT7
    r = np.arctan(r * RES0_U_GNOMONIC)
    if (not substrate) and res % 2 == 1:
        theta = _pos_angle(theta + AP7_ROT_RADS)
    az = _pos_angle(FACE_AXIS_AZ[face] - theta)
    flat = FACE_CENTER_GEO[face, 0]
    flng = FACE_CENTER_GEO[face, 1]
    sinlat = np.clip(np.sin(flat) * np.cos(r) + np.cos(flat) * np.sin(r) * np.cos(az), -1.0, 1.0)
    lat = np.arcsin(sinlat)
    with np.errstate(divide="ignore", invalid="ignore"):
        sinlng = np.clip(np.sin(az) * np.sin(r) / np.cos(lat), -1.0, 1.0)
        coslng = np.clip((np.cos(r) - np.sin(flat) * np.sin(lat)) / np.cos(flat) / np.cos(lat), -1.0, 1.0)
    lng = flng + np.arctan2(sinlng, coslng)
    lng = np.where(lng > math.pi, lng - TWO_PI, np.where(lng < -math.pi, lng + TWO_PI, lng))
    small = r < EPSILON
    lat = np.where(small, flat, lat)
    lng = np.where(small, flng, lng)
    return lat, lng


# --------------------------------------------------------------------------
# base cells and face transforms, derived from the geometry
# --------------------------------------------------------------------------

# The ten resolution-0 lattice positions that lie in or on a face triangle.
_TRIANGLE_POS = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 0], [0, 0, 1],
                          [1, 1, 0], [0, 1, 1], [1, 0, 1],
                          [2, 0, 0], [0, 2, 0], [0, 0, 2]], dtype=np.int64)
# Edge quadrants: IJ (k == 0), KI (j == 0), JK (i == 0) and the vertex pairs on them.
_QUADRANT_VERTICES = {"IJ": ((2, 0, 0), (0, 2, 0)),
                      "KI": ((0, 0, 2), (2, 0, 0)),
                      "JK": ((0, 2, 0), (0, 0, 2))}
_QUADRANT_INDEX = {"IJ": 1, "KI": 2, "JK": 3}
# Which edges each face owns as the home of the base cell on that edge: the
# northern cap (faces 0-4) owns its IJ and JK edges, the upper belt (5-9) its
# KI edge, the lower belt (10-14) its IJ edge and the southern cap (15-19) its
# JK and KI edges.
_EDGE_OWNERSHIP = [((1, 1, 0), (0, 1, 1))] * 5 + [((1, 0, 1),)] * 5 + \
    [((1, 1, 0),)] * 5 + [((0, 1, 1), (1, 0, 1))] * 5


def _apply_rot(ijk, n, cw=False):
    for _ in range(n % 6):
        ijk = _rotate_cw(ijk) if cw else _rotate_ccw(ijk)
    return ijk


class _Tables:
    pass


def _build_tables() -> _Tables:
    t = _Tables()
    faces = np.repeat(np.arange(20), len(_TRIANGLE_POS))
    pos = np.tile(_TRIANGLE_POS, (20, 1))
    x, y = _ijk_to_hex2d(pos)
    lat, lng = _hex2d_to_geo(x, y, faces, 0)
    xyz = _unit_vec(lat, lng)

    # cluster the 200 positions into the 122 distinct base cells
    centers = []
    member = np.empty(len(pos), dtype=np.int64)
    for n, v in enumerate(xyz):
        for c, w in enumerate(centers):
            if np.dot(v - w, v - w) < 1e-18:
                member[n] = c
                break
        else:
            member[n] = len(centers)
            centers.append(v)
    centers = np.array(centers)
    assert len(centers) == NUM_BASE_CELLS, len(centers)
    # base cells are numbered from north to south by the latitude of their centre
    order = np.argsort(-centers[:, 2], kind="stable")
    number = np.empty(NUM_BASE_CELLS, dtype=np.int64)
    number[order] = np.arange(NUM_BASE_CELLS)
    t.bc_xyz = centers[order]
    cell_of_pos = number[member]

    is_vertex = pos.max(axis=1) == 2
    t.is_pentagon = np.zeros(NUM_BASE_CELLS, dtype=bool)
    t.is_pentagon[cell_of_pos[is_vertex]] = True

    # face neighbours: for each face and edge quadrant, the face across it and
    # the rigid transform (ccw rotations, then translation) of its lattice
    vert_key = {}
    for f in range(20):
        for v in ((2, 0, 0), (0, 2, 0), (0, 0, 2)):
            vx, vy = _ijk_to_hex2d(np.array([v]))
            la, lo = _hex2d_to_geo(vx, vy, np.array([f]), 0)
            p = _unit_vec(la, lo)[0]
            for key, (w, members) in list(vert_key.items()):
                if np.dot(p - w, p - w) < 1e-18:
                    members.append((f, v))
                    break
            else:
                vert_key[len(vert_key)] = (p, [(f, v)])
    assert len(vert_key) == 12
    vertex_id = {}
    for key, (_, members) in vert_key.items():
        for f, v in members:
            vertex_id[(f, v)] = key
    t.neighbor_face = np.zeros((20, 4), dtype=np.int64)
    t.neighbor_rot = np.zeros((20, 4), dtype=np.int64)
    t.neighbor_trans = np.zeros((20, 4, 3), dtype=np.int64)
    for f in range(20):
        t.neighbor_face[f, 0] = f
        for quad, (va, vb) in _QUADRANT_VERTICES.items():
            ka, kb = vertex_id[(f, va)], vertex_id[(f, vb)]
            g = [h for h in range(20) if h != f
                 and any(vertex_id.get((h, w)) == ka for w in ((2, 0, 0), (0, 2, 0), (0, 0, 2)))
                 and any(vertex_id.get((h, w)) == kb for w in ((2, 0, 0), (0, 2, 0), (0, 0, 2)))]
            assert len(g) == 1
            g = g[0]
            ga = [w for w in ((2, 0, 0), (0, 2, 0), (0, 0, 2)) if vertex_id[(g, w)] == ka][0]
            gb = [w for w in ((2, 0, 0), (0, 2, 0), (0, 0, 2)) if vertex_id[(g, w)] == kb][0]
            found = None
            for rot in range(6):
                ra = _apply_rot(np.array(va), rot)
                rb = _apply_rot(np.array(vb), rot)
                ta = _normalize(np.array(ga) - ra)
                tb = _normalize(np.array(gb) - rb)
                if np.array_equal(ta, tb):
                    found = (rot, ta)
                    break
            assert found is not None
            q = _QUADRANT_INDEX[quad]
            t.neighbor_face[f, q] = g
            t.neighbor_rot[f, q] = found[0]
            t.neighbor_trans[f, q] = found[1]

    # home face and coordinates of each base cell
    t.home_face = np.full(NUM_BASE_CELLS, -1, dtype=np.int64)
    t.home_ijk = np.zeros((NUM_BASE_CELLS, 3), dtype=np.int64)
    for n in range(len(pos)):
        f, p, b = faces[n], tuple(pos[n]), cell_of_pos[n]
        s = sum(p)
        if s <= 1:
            owner = True
        elif max(p) == 2:
            owner = p == (2, 0, 0) and (t.home_face[b] == -1 or f < t.home_face[b])
        else:
            owner = p in _EDGE_OWNERSHIP[f]
            assert not (owner and t.home_face[b] != -1), "edge owned twice"
        if owner:
            t.home_face[b] = f
            t.home_ijk[b] = p
    assert (t.home_face >= 0).all()

    # base cell and rotation for every face and ijk in 0..2
    t.fijk_bc = np.zeros((20, 3, 3, 3), dtype=np.int64)
    t.fijk_rot = np.zeros((20, 3, 3, 3), dtype=np.int64)
    grid = np.array([(i, j, k) for i in range(3) for j in range(3) for k in range(3)], dtype=np.int64)
    for f in range(20):
        gx, gy = _ijk_to_hex2d(grid)
        la, lo = _hex2d_to_geo(gx, gy, np.full(len(grid), f), 0)
        v = _unit_vec(la, lo)
        bc = np.argmax(v @ t.bc_xyz.T, axis=1)
        for n, (i, j, k) in enumerate(grid):
            b = bc[n]
            t.fijk_bc[f, i, j, k] = b
            t.fijk_rot[f, i, j, k] = 0 if t.home_face[b] == f else _axis_rotation(t, f, b, v[n])
    t.cw_offset = np.zeros((NUM_BASE_CELLS, 20), dtype=bool)
    return t


def _axis_rotation(t, f, b, at_xyz):
    """Ccw 60-degree turns taking face f's lattice axes onto base cell b's home axes."""
    h = t.home_face[b]
    lat = np.array([math.asin(max(-1.0, min(1.0, at_xyz[2])))])
    lng = np.array([math.atan2(at_xyz[1], at_xyz[0])])
    _, hx, hy = _geo_to_hex2d(lat, lng, 0, face=np.array([h]))
    eps = 1e-4
    la2, lo2 = _hex2d_to_geo(hx + eps, hy, np.array([h]), 0)
    _, fx1, fy1 = _geo_to_hex2d(lat, lng, 0, face=np.array([f]))
    _, fx2, fy2 = _geo_to_hex2d(la2, lo2, 0, face=np.array([f]))
    phi = math.degrees(math.atan2(fy2[0] - fy1[0], fx2[0] - fx1[0]))
    return int(round(-phi / 60.0)) % 6


T = _build_tables()


# --------------------------------------------------------------------------
# index packing
# --------------------------------------------------------------------------

def _pack(res, base_cell, digits):
    """digits: (n, res) int64 array for resolutions 1..res."""
    h = (np.int64(1) << np.int64(59)) | (np.int64(res) << np.int64(52)) | (base_cell.astype(np.int64) << np.int64(45))
    for r in range(1, MAX_RES + 1):
        d = digits[:, r - 1] if r <= res else np.int64(7)
        h = h | (np.asarray(d, dtype=np.int64) << np.int64(3 * (MAX_RES - r)))
    return h


def _unpack(h, res):
    h = np.asarray(h, dtype=np.int64)
    bc = (h >> np.int64(45)) & np.int64(0x7F)
    digits = np.stack([(h >> np.int64(3 * (MAX_RES - r))) & np.int64(7) for r in range(1, res + 1)], -1) \
        if res > 0 else np.zeros((len(h), 0), dtype=np.int64)
    return bc, digits


def _leading_digit(digits):
    """First non-zero digit per row, 0 when all are zero."""
    if digits.shape[1] == 0:
        return np.zeros(len(digits), dtype=np.int64)
    nz = digits != 0
    first = np.argmax(nz, axis=1)
    lead = digits[np.arange(len(digits)), first]
    return np.where(nz.any(axis=1), lead, 0)


def _rotate_digits(digits, mask, table):
    out = digits.copy()
    out[mask] = table[digits[mask]]
    return out


def _rotate_pent_ccw(digits):
    """Rotate pentagon-based digit rows 60 degrees ccw; a row whose leading
    digit would fall in the deleted k sub-sequence turns one step further."""
    once = ROT_CCW[digits]
    twice = ROT_CCW[once]
    return np.where((_leading_digit(once) == K_DIGIT)[:, None], twice, once)


# --------------------------------------------------------------------------
# face ijk -> cell
# --------------------------------------------------------------------------

def _face_digits(ijk, res):
    """Digits (in the face's own orientation) and resolution-0 lattice position."""
    n = len(ijk)
    digits = np.zeros((n, res), dtype=np.int64)
    cur = ijk.copy()
    for r in range(res - 1, -1, -1):
        last = cur
        if (r + 1) % 2 == 1:
            cur = _up_ap7(cur)
            center = _down_ap7(cur)
        else:
            cur = _up_ap7r(cur)
            center = _down_ap7r(cur)
        diff = _normalize(last - center)
        digits[:, r] = diff[:, 0] * 4 + diff[:, 1] * 2 + diff[:, 2]
    return digits, cur


def _face_ijk_to_cell(face, ijk, res, tables=T):
    """Cell ids of lattice positions ``ijk`` (n, 3) on ``face`` at ``res``.

    Positions must lie on their face (or close enough that the resolution-0
    ancestor stays within the face's 0..2 lattice).  Returns (ids, valid).
    """
    digits, cur = _face_digits(ijk, res)
    valid = (cur <= 2).all(axis=1)
    ci = np.clip(cur, 0, 2)
    bc = tables.fijk_bc[face, ci[:, 0], ci[:, 1], ci[:, 2]]
    rot = tables.fijk_rot[face, ci[:, 0], ci[:, 1], ci[:, 2]]
    pent = tables.is_pentagon[bc]

    hexa = ~pent
    for step in range(1, 6):
        m = hexa & (rot >= step)
        if m.any():
            digits = _rotate_digits(digits, m, ROT_CCW)
    if pent.any() and res > 0:
        lead_k = pent & (_leading_digit(digits) == K_DIGIT)
        cw = lead_k & tables.cw_offset[bc, face]
        digits = _rotate_digits(digits, cw, ROT_CW)
        digits = _rotate_digits(digits, lead_k & ~cw, ROT_CCW)
        for step in range(1, 6):
            m = pent & (rot >= step)
            if m.any():
                digits[m] = _rotate_pent_ccw(digits[m])
    return _pack(res, bc, digits), valid


# --------------------------------------------------------------------------
# cell -> face ijk (used for the disk fallback and for deriving tables)
# --------------------------------------------------------------------------

def _adjust_overage(face, ijk, res, pent_leading4, substrate=False, tables=T):
    """One Class II overage step.  Returns (face, ijk, overage_flag)."""
    max_dim = 2 * 7 ** (res // 2)
    unit = 7 ** (res // 2)
    if substrate:
        max_dim *= 3
        unit *= 3
    s = ijk.sum(axis=1)
    over = s > max_dim
    if not over.any():
        return face, ijk, over
    i, j, k = ijk[:, 0], ijk[:, 1], ijk[:, 2]
    quad = np.where(k > 0, np.where(j > 0, 3, 2), 1)
    ijk = ijk.copy()
    adj = over & (quad == 2) & pent_leading4
    if adj.any():
        origin = np.array([max_dim, 0, 0], dtype=np.int64)
        tmp = _rotate_cw(ijk[adj] - origin)
        ijk[adj] = _normalize(tmp + origin)
    new_face = np.where(over, tables.neighbor_face[face, quad], face)
    rot = np.where(over, tables.neighbor_rot[face, quad], 0)
    trans = tables.neighbor_trans[face, quad] * unit
    for step in range(1, 6):
        m = rot >= step
        if m.any():
            ijk[m] = _rotate_ccw(ijk[m])
    ijk = np.where(over[:, None], _normalize(ijk + trans), ijk)
    return new_face, ijk, over


def cell_to_face_ijk(h, res, tables=T):
    """Face and lattice position of the centre of each cell id (n,)."""
    bc, digits = _unpack(h, res)
    pent = tables.is_pentagon[bc]
    lead = _leading_digit(digits)
    digits = _rotate_digits(digits, pent & (lead == IK_DIGIT), ROT_CW)
    face = tables.home_face[bc].copy()
    ijk = tables.home_ijk[bc].copy()
    for r in range(1, res + 1):
        ijk = _down_ap7(ijk) if r % 2 == 1 else _down_ap7r(ijk)
        ijk = _normalize(ijk + UNIT_IJK[np.minimum(digits[:, r - 1], 6)])
    possible = pent | ~((res == 0) | (tables.home_ijk[bc] == 0).all(axis=1))
    orig = ijk.copy()
    work_res = res
    if res % 2 == 1:
        ijk = _down_ap7r(ijk)
        work_res = res + 1
    lead = _leading_digit(digits)
    pl4 = pent & (lead == I_DIGIT)
    f2, ijk2, over = _adjust_overage(face, ijk, work_res, pl4, tables=tables)
    over &= possible
    f2 = np.where(over, f2, face)
    ijk2 = np.where(over[:, None], ijk2, ijk)
    for _ in range(3):
        pm = over & pent
        if not pm.any():
            break
        f3, ijk3, o3 = _adjust_overage(f2, ijk2, work_res, np.zeros(len(f2), bool), tables=tables)
        o3 &= pm
        f2 = np.where(o3, f3, f2)
        ijk2 = np.where(o3[:, None], ijk3, ijk2)
    if work_res != res:
        ijk2 = np.where(over[:, None], _up_ap7r(ijk2), orig)
    return f2, ijk2


def cell_to_latlng(h, res):
    """Centre of each cell in degrees."""
    face, ijk = cell_to_face_ijk(np.asarray(h, dtype=np.int64), res)
    x, y = _ijk_to_hex2d(ijk)
    lat, lng = _hex2d_to_geo(x, y, face, res)
    return np.degrees(lat), np.degrees(lng)


# --------------------------------------------------------------------------
# pentagon rotations, fixed by round trips through cell centres
# --------------------------------------------------------------------------

def _derive_pentagon_rotations(tables=T):
    """Choose, for every face around a pentagon, the rotation and offset
    direction under which points near the pentagon map to cells whose centres
    are those points' own cells."""
    rng = np.random.default_rng(7)
    for b in np.nonzero(tables.is_pentagon)[0]:
        for f in range(20):
            for vpos in ((2, 0, 0), (0, 2, 0), (0, 0, 2)):
                if tables.fijk_bc[f][vpos] != b:
                    continue
                if tables.home_face[b] == f:
                    continue
                vx, vy = _ijk_to_hex2d(np.array([vpos]))
                # sample points on face f inside the pentagon's base cell, and
                # keep a few whose leading digit lies in the deleted k sector
                ang = rng.uniform(0, TWO_PI, 4000)
                rad = rng.uniform(0.02, 0.55, 4000)
                px = vx[0] + rad * np.cos(ang)
                py = vy[0] + rad * np.sin(ang)
                la, lo = _hex2d_to_geo(px, py, np.full(len(px), f), 0)
                cf, _ = _closest_face(la, lo)
                la, lo = la[cf == f], lo[cf == f]
                _, hx, hy = _geo_to_hex2d(la, lo, 3, face=np.full(len(la), f))
                dg, _ = _face_digits(_hex2d_to_ijk(hx, hy), 3)
                lead_k = _leading_digit(dg) == K_DIGIT
                k_pts = np.nonzero(lead_k)[0][:40]
                other = np.nonzero(~lead_k)[0][:60]

                def worst(points):
                    cells = _latlng_rad_to_cell(la[points], lo[points], 3, tables)
                    clat, clng = cell_to_latlng(cells, 3)
                    d = _gc_dist(la[points], lo[points], np.radians(clat), np.radians(clng))
                    return float(d.max()) if len(points) else 0.0

                guess = int(tables.fijk_rot[f][vpos])
                errs = []
                for rot in (guess, (guess + 1) % 6, (guess + 5) % 6):
                    tables.fijk_rot[f][vpos] = rot
                    errs.append((worst(other), rot))
                rot = min(errs)[1]
                tables.fijk_rot[f][vpos] = rot
                cw_errs = []
                for cw in (False, True):
                    tables.cw_offset[b, f] = cw
                    cw_errs.append((worst(k_pts), cw))
                best = (0.0, rot, min(cw_errs)[1])
                tables.fijk_rot[f][vpos] = best[1]
                tables.cw_offset[b, f] = best[2]


def _gc_dist(lat1, lng1, lat2, lng2):
    s = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    return 2 * np.arcsin(np.sqrt(np.clip(s, 0, 1)))


# --------------------------------------------------------------------------
# public API
# --------------------------------------------------------------------------

def _latlng_rad_to_cell(lat, lng, res, tables=T):
    face, x, y = _geo_to_hex2d(lat, lng, res)
    ijk = _hex2d_to_ijk(x, y)
    cells, _ = _face_ijk_to_cell(face, ijk, res, tables)
    return cells


_derive_pentagon_rotations()


def latlng_to_cell(lat_deg, lng_deg, res):
    """H3 cell ids (int64) of points in degrees; -1 where the point is null,
    not finite or outside [-90, 90] x [-180, 180]."""
    lat_deg = np.asarray(lat_deg, dtype=np.float64)
    lng_deg = np.asarray(lng_deg, dtype=np.float64)
    out = np.full(lat_deg.shape, -1, dtype=np.int64)
    ok = np.isfinite(lat_deg) & np.isfinite(lng_deg) & (np.abs(lat_deg) <= 90.0) & (np.abs(lng_deg) <= 180.0)
    if ok.any():
        out[ok] = _latlng_rad_to_cell(np.radians(lat_deg[ok]), np.radians(lng_deg[ok]), res)
    return out


def latlng_to_face_ijk(lat_deg, lng_deg, res):
    lat = np.radians(np.asarray(lat_deg, dtype=np.float64))
    lng = np.radians(np.asarray(lng_deg, dtype=np.float64))
    face, x, y = _geo_to_hex2d(lat, lng, res)
    return face, _hex2d_to_ijk(x, y)


def cell_to_hex(cells):
    """15-digit lower-case hexadecimal text; None for -1."""
    return [None if c < 0 else format(int(c), "015x") for c in np.asarray(cells, dtype=np.int64)]


def is_pentagon_cell(cells, res):
    bc, digits = _unpack(cells, res)
    return T.is_pentagon[bc] & ((digits == 0).all(axis=1))


@lru_cache(maxsize=64)
def _disk_offsets(k):
    """Lattice offsets (as normalised ijk) within k steps, and their distance."""
    offs, dist = [], []
    # i- and j-axes are 120 degrees apart: |a i + b j| = max(|a|, |b|, |a - b|)
    for a in range(-k, k + 1):
        for b in range(max(-k, a - k), min(k, a + k) + 1):
            offs.append((a, b, 0))
            dist.append(max(abs(a), abs(b), abs(a - b)))
    return np.array(offs, dtype=np.int64), np.array(dist, dtype=np.int64)


def _unfold_to_cells(face, ijk, res, tables=T):
    """Cells of lattice positions given in a face's unfolded plane.

    Positions beyond the face's edge are moved to the neighbouring face with
    one rigid unfolding step.  Returns (cells, ok) where ok is False where one
    step was not enough (the position lies beyond a vertex)."""
    work = ijk
    work_res = res
    if res % 2 == 1:
        work = _down_ap7r(ijk)
        work_res = res + 1
    f2, w2, over = _adjust_overage(face, work, work_res, np.zeros(len(face), bool), tables=tables)
    max_dim = 2 * 7 ** (work_res // 2)
    ok = w2.sum(axis=1) <= max_dim
    if work_res != res:
        w2 = np.where(over[:, None], _up_ap7r(w2), ijk)
    cells, valid = _face_ijk_to_cell(f2, w2, res, tables)
    return cells, ok & valid


def grid_disk(center_lat, center_lng, k, res=7):
    """Cells within ``k`` grid steps of the cell containing each centre point.

    Returns (owner, cells, distance): ``owner`` indexes the input row of each
    output cell.  Rows with a null/invalid point or k < 0 give no cells.
    """
    lat = np.asarray(center_lat, dtype=np.float64)
    lng = np.asarray(center_lng, dtype=np.float64)
    ok = np.isfinite(lat) & np.isfinite(lng) & (np.abs(lat) <= 90) & (np.abs(lng) <= 180)
    cells = np.full(len(lat), -1, dtype=np.int64)
    if ok.any():
        cells[ok] = latlng_to_cell(lat[ok], lng[ok], res)
    return grid_disk_cells(cells, k, res)


def grid_disk_cells(centers, k, res=7):
    """Cells within ``k`` grid steps of each centre cell id (-1 = none).

    Inside one face's unfolded lattice the disk is the hexagon of lattice
    offsets, mapped to ids in bulk; disks that contain a pentagon or wrap
    around an icosahedron vertex are found by a breadth-first search over
    cell neighbours instead.  Returns (owner, cells, distance)."""
    centers = np.asarray(centers, dtype=np.int64)
    k = np.asarray(k, dtype=np.int64)
    owners, cells, dists = [], [], []
    idx = np.nonzero((centers >= 0) & (k >= 0))[0]
    if len(idx) == 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, e
    face, ijk = cell_to_face_ijk(centers[idx], res)
    slow = []
    for kk in np.unique(k[idx]):
        sel = np.nonzero(k[idx] == kk)[0]
        offs, dist = _disk_offsets(int(kk))
        m = len(offs)
        # bounded chunks keep the expanded arrays small
        step = max(1, 200000 // m)
        for lo in range(0, len(sel), step):
            part = sel[lo:lo + step]
            f = np.repeat(face[part], m)
            pos = _normalize(np.repeat(ijk[part], m, axis=0) + np.tile(offs, (len(part), 1)))
            c, good = _unfold_to_cells(f, pos, res)
            good = good.reshape(len(part), m)
            pent = is_pentagon_cell(c, res).reshape(len(part), m)
            fast = good.all(axis=1) & ~pent.any(axis=1)
            rows = np.nonzero(fast)[0]
            if len(rows):
                owners.append(np.repeat(idx[part[rows]], m))
                cells.append(c.reshape(len(part), m)[rows].ravel())
                dists.append(np.tile(dist, len(rows)))
            for r in np.nonzero(~fast)[0]:
                slow.append((idx[part[r]], int(kk)))
    for row, kk in slow:
        _, c, d = _disk_by_search_from_cell(int(centers[row]), kk, res)
        owners.append(np.full(len(c), row))
        cells.append(c)
        dists.append(d)
    return np.concatenate(owners), np.concatenate(cells), np.concatenate(dists)


def cell_neighbors(cells, res):
    """The distinct neighbours of each cell (list of arrays), found through the
    cells containing the six lattice neighbours of its centre."""
    face, ijk = cell_to_face_ijk(np.asarray(cells, dtype=np.int64), res)
    n = len(cells)
    units = UNIT_IJK[1:]
    f = np.repeat(face, 6)
    pos = _normalize(np.repeat(ijk, 6, axis=0) + np.tile(units, (n, 1)))
    x, y = _ijk_to_hex2d(pos)
    lat, lng = _hex2d_to_geo(x, y, f, res)
    nb = _latlng_rad_to_cell(lat, lng, res).reshape(n, 6)
    return nb


def _disk_by_search(lat, lng, k, res):
    start = latlng_to_cell(np.array([lat]), np.array([lng]), res)[0]
    return _disk_by_search_from_cell(int(start), k, res)


def _disk_by_search_from_cell(start, k, res):
    """Breadth-first disk over the neighbour graph, for disks that reach a
    pentagon or wrap around an icosahedron vertex."""
    seen = {int(start): 0}
    frontier = np.array([start], dtype=np.int64)
    for step in range(1, k + 1):
        if len(frontier) == 0:
            break
        nb = cell_neighbors(frontier, res).ravel()
        nxt = []
        for c in np.unique(nb):
            c = int(c)
            if c not in seen:
                seen[c] = step
                nxt.append(c)
        frontier = np.array(nxt, dtype=np.int64)
    cells = np.array(list(seen.keys()), dtype=np.int64)
    dist = np.array(list(seen.values()), dtype=np.int64)
    return None, cells, dist
