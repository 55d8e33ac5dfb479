"""Walking through groups of sorted rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]
                  ) -> Iterator[pd.DataFrame]:
    """Cut a partition sorted by ``keys`` into one frame per key.

    Thousands of small groups cost far less this way than as separate calls of
    ``applyInPandas``; only the group at hand is held.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[k].to_numpy() for k in keys]
        new = np.zeros(len(batch), bool)
        for values in columns:
            new[1:] |= values[1:] != values[:-1]
        if held:
            last = held[-1]
            new[0] = any(last[k].iloc[-1] != c[0]
                         for k, c in zip(keys, columns))
        cuts = np.flatnonzero(new)
        if not held:
            cuts = np.append(0, cuts)
        start = 0
        for cut in cuts:
            if cut > start:
                held.append(batch.iloc[start:cut])
            if held:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            start = cut
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]
