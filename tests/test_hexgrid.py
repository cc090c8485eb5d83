"""The H3 grid core: published ids, grid counts, round trips, disks."""

import numpy as np

from geohazard.functions import hexgrid as H


def test_known_cells():
    assert H.cell_to_hex(H.latlng_to_cell([37.3615593], [-122.0553238], 7)) == ["87283472bffffff"]
    assert H.cell_to_hex(H.latlng_to_cell([37.7752702151959], [-122.418307270836], 9)) == ["8928308280fffff"]
    assert H.cell_to_hex(H.latlng_to_cell([90.0, -90.0], [0.0, 0.0], 0)) == ["8001fffffffffff", "80f3fffffffffff"]


def test_base_cells_and_pentagons():
    assert list(np.nonzero(H.T.is_pentagon)[0]) == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]


def test_cell_counts_at_coarse_resolutions():
    rng = np.random.default_rng(0)
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, 300000)))
    lng = rng.uniform(-180, 180, 300000)
    assert len(np.unique(H.latlng_to_cell(lat, lng, 0))) == 122
    assert len(np.unique(H.latlng_to_cell(lat, lng, 1))) == 2 + 120 * 7


def test_centre_round_trip_everywhere():
    rng = np.random.default_rng(1)
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, 50000)))
    lng = rng.uniform(-180, 180, 50000)
    for res in (2, 3, 5, 7):
        cells = H.latlng_to_cell(lat, lng, res)
        clat, clng = H.cell_to_latlng(cells, res)
        assert (H.latlng_to_cell(clat, clng, res) == cells).all()


def test_invalid_points_have_no_cell():
    cells = H.latlng_to_cell([np.nan, 91.0, 10.0, 0.0], [0.0, 0.0, 181.0, -180.0], 7)
    assert list(cells[:3]) == [-1, -1, -1] and cells[3] >= 0


def test_disk_matches_neighbour_search_and_sizes():
    rng = np.random.default_rng(2)
    lat = np.concatenate([np.degrees(np.arcsin(rng.uniform(-1, 1, 60))),
                          10.447 + rng.normal(0, 0.5, 10)])      # near a pentagon
    lng = np.concatenate([rng.uniform(-180, 180, 60), 58.158 + rng.normal(0, 0.5, 10)])
    k = rng.integers(0, 9, len(lat))
    owner, cells, dist = H.grid_disk(lat, lng, k, 7)
    for row in range(len(lat)):
        m = owner == row
        got = dict(zip(cells[m].tolist(), dist[m].tolist()))
        _, c2, d2 = H._disk_by_search(lat[row], lng[row], int(k[row]), 7)
        assert got == dict(zip(c2.tolist(), d2.tolist()))
        centre = H.latlng_to_cell([lat[row]], [lng[row]], 7)
        if not H.is_pentagon_cell(np.array(list(got)), 7).any():
            assert len(got) == 3 * k[row] * (k[row] + 1) + 1
        assert got[int(centre[0])] == 0


def test_neighbours_are_symmetric():
    rng = np.random.default_rng(3)
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, 200)))
    lng = rng.uniform(-180, 180, 200)
    cells = H.latlng_to_cell(lat, lng, 7)
    nb = H.cell_neighbors(cells, 7)
    for c, row in zip(cells, nb):
        for n in set(row.tolist()):
            assert c in set(H.cell_neighbors(np.array([n]), 7)[0].tolist())


def test_negative_k_and_null_centre_give_nothing():
    owner, cells, dist = H.grid_disk([10.0, np.nan], [10.0, 0.0], [-1, 3], 7)
    assert len(cells) == 0


def test_coarse_cell_is_usually_the_parent_in_every_base_cell():
    rng = np.random.default_rng(5)
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, 400000)))
    lng = rng.uniform(-180, 180, 400000)
    c7, c5 = H.latlng_to_cell(lat, lng, 7), H.latlng_to_cell(lat, lng, 5)
    tail = np.int64(0)
    for r in range(6, 16):
        tail |= np.int64(7) << np.int64(3 * (15 - r))
    parent = (c7 & ~(np.int64(0xF) << np.int64(52))) | (np.int64(5) << np.int64(52)) | tail
    base, _ = H._unpack(c7, 7)
    agree = parent == c5
    for b in range(122):
        assert agree[base == b].mean() > 0.9
