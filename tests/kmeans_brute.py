"""A brute-force k-means over plain Python/numpy, used as the expected result in tests."""

from __future__ import annotations

import numpy as np


def nearest(points: np.ndarray, centres: list) -> tuple[np.ndarray, np.ndarray]:
    """Index into ``centres`` (sorted by id) and distance of the nearest centre per point."""
    ids = np.array([c[0] for c in centres])
    cxy = np.array([[c[1], c[2]] for c in centres], dtype=float)
    dx = points[:, 0:1] - cxy[None, :, 0]
    dy = points[:, 1:2] - cxy[None, :, 1]
    d = np.sqrt(dx * dx + dy * dy)
    order = np.argsort(ids, kind="stable")
    d = d[:, order]
    idx = np.argmin(d, axis=1)  # first minimum = lowest id
    return ids[order][idx], d[np.arange(len(points)), idx]


def lloyd(points: np.ndarray, seeds: list, max_iter: int, threshold: float | None):
    """History [(iteration, {id: (cx, cy)})], sizes per round and whether it stopped early."""
    current = {c[0]: (c[1], c[2]) for c in seeds}
    history, sizes = [], []
    for it in range(max_iter):
        if not current:
            break
        cs = sorted((k, v[0], v[1]) for k, v in current.items())
        lab, _ = nearest(points, cs) if len(points) else (np.array([], dtype=int), None)
        produced, n = {}, {}
        for cid in sorted(set(lab.tolist())):
            m = lab == cid
            produced[cid] = (points[m, 0].sum() / m.sum(), points[m, 1].sum() / m.sum())
            n[cid] = int(m.sum())
        shifts = [np.hypot(produced[c][0] - current[c][0], produced[c][1] - current[c][1])
                  for c in produced if c in current]
        history.append((it, produced))
        sizes.append(n)
        entering = current
        current = produced
        if threshold is not None and all(s <= threshold for s in shifts):
            return history, sizes, True, entering
    return history, sizes, False, current
