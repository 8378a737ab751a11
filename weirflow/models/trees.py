"""The arithmetic of regression trees on one shard of rows, for use inside tasks.

Labels and leaves are whole numbers, and random draws follow from the numbers of trees and rows. Sums are therefore
exact, and a tree does not depend on which others are grown beside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from weirflow.models.families import (
    MAX_BINS,
    MAX_SHARD_ROWS,
    SEED,
    BoostingParams,
    ForestParams,
)

# A scaled feature is squeezed into this many levels by a logistic curve that puts its quartiles at a quarter and at
# three quarters. Bins of equal width in levels then hold similar numbers of rows, without a table of bin edges.
QUANTIZATION_LEVELS = 1 << 14
SIGMOID_STEEPNESS = math.log(9)

# The cumulative chances of drawing a row 0, 1, 2, ... times into a bootstrap sample.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(times) for times in range(8))
)

_LAST_BIN = MAX_BINS - 1
# A histogram cell holds the sum of its values above the count of its rows.
_SUM_SHIFT = MAX_SHARD_ROWS.bit_length() + 1
_COUNT_MASK = (1 << _SUM_SHIFT) - 1
# The cells that are searched for cuts together. Their arrays fit the cache.
_SCAN_CHUNK_CELLS = 1 << 16
# Numpy copies arrays with shorter rows than this through a buffer before it computes with them.
_BUFFER_SIZE = 512

# From this many rows per bin on, a node of a boosted tree is cheaper to cut by its histogram than by sorting.
_HISTOGRAM_ROWS_PER_BIN = 1
# Keeping such histograms pays only if the large roots have this many rows times features.
_MIN_HISTOGRAM_CELLS = 8_000

# The pairs of a row and a tree that are walked together. Their arrays fit the cache.
_TRAVERSAL_BATCH_SIZE = 1 << 14

# From this many rows on, they are sifted through a tree's upper levels as bits, 64 at a time, instead of walking them.
_FEWEST_SIFTED_ROWS, _SIFTED_LEVELS = 256, 8
# The pairs of a row and a tree that are sifted together.
_FILTER_BATCH_SIZE = 1 << 16


class Ensemble(NamedTuple):
    """Trees as flat arrays with an entry per node, one tree after the other. ``sizes`` counts each tree's nodes.

    A row at a fork ``jumps`` that many nodes on, and one more if its feature exceeds the threshold. A leaf's jump is
    zero. All distances are relative, so ensembles are joined by concatenating their arrays and cut by slicing them.
    """

    sizes: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    jumps: np.ndarray
    outputs: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """The leaves that rows of features reach, by tree and row, for a few trees at a time."""
        roots = self.roots
        together = _TRAVERSAL_BATCH_SIZE // (len(inputs) + 1) + 1
        for first in range(0, len(roots), together):
            yield self._walk(
                inputs,
                np.repeat(roots[first : first + together, None], len(inputs), axis=1),
            )

    def slots(self, inputs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree: some of its nodes, and for each row the *slot* among them that holds its leaf.

        All rows of a leaf have the same slot.
        """
        inputs = np.ascontiguousarray(inputs)
        for root, size, (nodes, slots) in zip(
            self.roots, self.sizes, self._sift(inputs)
        ):
            if self.jumps.take(nodes).any():
                nodes, slots = (
                    np.arange(root, root + size),
                    self._walk(inputs, nodes.take(slots)) - root,
                )
            yield nodes, slots

    def total(self, inputs: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row."""
        total = np.zeros(len(inputs))
        if len(inputs) < _FEWEST_SIFTED_ROWS:
            return sum(
                (self.outputs.take(node).sum(axis=0) for node in self.leaves(inputs)),
                total,
            )
        for outputs in self.each_output(inputs):
            total += outputs
        return total

    def each_output(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, its output for each row."""
        return (
            self.outputs.take(nodes).astype(float).take(slots, mode="clip")
            for nodes, slots in self.slots(inputs)
        )

    def on_levels(self) -> Ensemble:
        """The same trees for rows that have the levels of their scaled features."""
        last_low_levels = (
            _dequantize(np.arange(QUANTIZATION_LEVELS + 1)).searchsorted(
                self.thresholds, "right"
            )
            - 1
        )
        return self._replace(thresholds=last_low_levels.astype(np.int16))

    def _walk(self, inputs: np.ndarray, node: np.ndarray) -> np.ndarray:
        cells = inputs.ravel()
        row_starts = np.arange(len(inputs)) * inputs.shape[1]
        while (jump := self.jumps.take(node)).any():
            node += jump + (
                cells.take(row_starts + self.features.take(node))
                > self.thresholds.take(node)
            )
        return node

    def _sift(self, inputs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree: the node at the end of every path through its upper levels, and each row's path.

        A path has a bit per level, the root's lowest, which is set where the row exceeds the threshold.
        """
        levels = [self.roots[None]]
        while (
            len(levels) <= _SIFTED_LEVELS
            and (jump := self.jumps.take(levels[-1])).any()
        ):
            levels.append(
                np.concatenate([levels[-1] + jump, levels[-1] + jump + (jump > 0)])
            )
        *upper, ends = levels
        is_asked = np.zeros(len(self.jumps), bool)
        for nodes in upper:
            is_asked[nodes] = self.jumps.take(nodes) > 0
        answers, answer_of = self._answers(inputs, np.flatnonzero(is_asked))

        together = _FILTER_BATCH_SIZE // (len(inputs) + 64) + 1
        for first in range(0, len(self.sizes), together):
            some = slice(first, first + together)
            on_path = np.empty((*ends[:, some].shape, answers.shape[1]), np.uint64)
            on_path[0], turns = ~np.uint64(0), []
            for nodes in upper:
                low = on_path[: len(nodes)]
                high = on_path[len(nodes) : 2 * len(nodes)]
                answers.take(
                    answer_of.take(nodes[:, some]), axis=0, out=high, mode="clip"
                )
                high &= low
                low ^= high
                turns.append(np.bitwise_or.reduce(high).view(np.uint8))
            paths = np.zeros((on_path.shape[1], len(inputs)), np.uint8)
            for turn in reversed(turns):
                paths += paths
                paths += np.unpackbits(turn, axis=1, count=len(inputs))
            yield from zip(ends[:, some].T, paths)

    def _answers(
        self, inputs: np.ndarray, forks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The rows that exceed each distinct threshold of some forks, as bits, and each node's place among those.

        No row exceeds the first, which stands for all other nodes.
        """
        forks = forks[np.lexsort((self.thresholds[forks], self.features[forks]))]
        features = self.features[forks]
        thresholds = self.thresholds[forks]
        is_new = np.ones(len(forks), bool)
        is_new[1:] = (features[1:] != features[:-1]) | (
            thresholds[1:] != thresholds[:-1]
        )
        features = features[is_new]
        thresholds = thresholds[is_new]
        answer_of = np.zeros(len(self.jumps), int)
        answer_of[forks] = is_new.cumsum()
        answers = np.zeros((len(features) + 1, 8 * (len(inputs) // 64 + 1)), np.uint8)
        for column, (start, end) in zip(
            inputs.T, pairwise(features.searchsorted(np.arange(inputs.shape[1] + 1)))
        ):
            if start < end:
                bits = np.packbits(
                    np.ascontiguousarray(column) > thresholds[start:end, None], axis=1
                )
                answers[start + 1 : end + 1, : bits.shape[1]] = bits
        return answers.view(np.uint64), answer_of


class Sample(NamedTuple):
    """The rows of a shard that one fit uses. Those that it does not learn from check it."""

    levels: np.ndarray
    labels: np.ndarray
    is_learned: np.ndarray
    # The sum of the trees that the fit already has.
    totals: np.ndarray

    def where(self, kept: np.ndarray) -> Sample:
        return Sample(*(values[kept] for values in self))

    def widened(self, width: int) -> Sample:
        """The same rows, filled up with constant features. No tree forks on those."""
        return self._replace(
            levels=np.pad(self.levels, ((0, 0), (0, width - self.levels.shape[1])))
        )

    def after(self, earlier: Sequence[Ensemble]) -> Sample:
        return self._replace(
            totals=self.totals
            + sum(part.on_levels().total(self.levels) for part in earlier)
        )


class _Nodes(NamedTuple):
    """The nodes of one tree per sample, level by level. A leaf is its own ``low`` child."""

    owner: np.ndarray
    feature: np.ndarray
    last_low_bin: np.ndarray
    low: np.ndarray
    gain: np.ndarray

    def cut(self, forks: np.ndarray, features: np.ndarray, cuts: _Splits) -> None:
        self.feature[forks], self.last_low_bin[forks], self.gain[forks] = (
            features,
            cuts.last_low_bins,
            cuts.gains,
        )


class _Splits(NamedTuple):
    """The nodes of a level that gain by a cut. Of equal cuts, that with the fewest low rows and first feature wins."""

    nodes: np.ndarray
    choices: np.ndarray
    last_low_bins: np.ndarray
    gains: np.ndarray


class _Histograms:
    """The histograms of the large nodes of some boosted trees, one level after the other.

    Of two siblings only the smaller is counted. The other has what that leaves of their parent.
    """

    def __init__(
        self,
        cells_of_rows: np.ndarray,
        drawn: np.ndarray,
        targets: np.ndarray,
        setting: BoostingParams,
    ) -> None:
        self._cells_of_rows = cells_of_rows
        self._drawn = drawn
        self._entries = (targets << _SUM_SHIFT) + 1
        self._shape = len(cells_of_rows), setting.bins
        self._fewest_rows = max(
            math.ceil(_HISTOGRAM_ROWS_PER_BIN * setting.bins), 2 * setting.leaf_size
        )
        # The newest level's large nodes, and for each the sums and counts by feature, up to every bin.
        self.nodes, self.cells = np.zeros(0, int), np.zeros((0, *self._shape), np.int64)

    def start(self, at: np.ndarray, sizes: np.ndarray) -> None:
        """Begin with the roots, given the node that each drawn row is at, and the rows of each node."""
        (roots,) = (sizes >= self._fewest_rows).nonzero()
        if sizes[roots].sum() * self._shape[0] >= _MIN_HISTOGRAM_CELLS:
            self.nodes, self.cells = roots, self._counted(roots, at, len(sizes))

    def descend(self, at: np.ndarray, sizes: np.ndarray, low: np.ndarray) -> None:
        """Go on to the children."""
        lows = low[self.nodes]
        (parents,) = (lows != self.nodes).nonzero()
        lows = lows[parents]
        is_high_larger = sizes[lows + 1] > sizes[lows]
        (kept,) = (sizes[lows + is_high_larger] >= self._fewest_rows).nonzero()
        larger = lows + is_high_larger
        smaller = lows + ~is_high_larger
        # The smaller siblings that are large as well come first, and stay where they were counted.
        kept = kept[np.argsort(-sizes[smaller[kept]])]
        n_large = len(kept) + np.count_nonzero(sizes[smaller] >= self._fewest_rows)
        self.nodes = np.concatenate([larger[kept], smaller[kept]])[:n_large]
        if len(kept):
            cells = np.empty((2 * len(kept), *self._shape), np.int64)
            rest = self.cells.take(parents[kept], 0, cells[: len(kept)], "wrap")
            rest -= self._counted(smaller[kept], at, len(sizes), cells[len(kept) :])
            self.cells = cells[:n_large]

    def _counted(
        self,
        nodes: np.ndarray,
        at: np.ndarray,
        n_nodes: int,
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        cells = np.zeros((len(nodes), *self._shape), np.int64)
        firsts = np.full(n_nodes, -1)
        firsts[nodes] = np.arange(len(nodes)) * math.prod(self._shape)
        firsts = _take(firsts, at)
        (own,) = (firsts >= 0).nonzero()
        places = _take(self._cells_of_rows, _take(self._drawn, own))
        places += _take(firsts, own)
        np.add.at(
            cells.ravel(),
            places.ravel(),
            _take(self._entries, own)[None].repeat(len(places), axis=0).ravel(),
        )
        return cells.cumsum(axis=2, out=out)


def grow(
    samples: Sequence[Sample],
    setting: BoostingParams | ForestParams,
    numbers: range,
    keep: bool,
    patiences: np.ndarray | float = math.inf,
) -> tuple[np.ndarray, np.ndarray, list[Ensemble]]:
    """Grow the trees of the given numbers for samples of equal width, side by side.

    For each sample this gives the squared error of its checked rows after every tree, the error that the forks on each
    feature removed, and with ``keep`` its trees. A boosted sample stops once as many trees as its patience have not
    lowered that error. Its remaining trees are single leaves that add nothing.
    """
    # Once it has freed one large block, the C allocator reuses the memory of smaller ones. That halves the time here.
    np.empty(30 << 20, np.uint8)
    levels, labels, is_learned, totals = _concat_samples(samples)
    count, width = len(samples), levels.shape[1]
    bins = np.ascontiguousarray(
        levels.T.astype(np.int32) * setting.bins // (QUANTIZATION_LEVELS + 1), np.uint8
    )
    cells_of_rows = bins + np.arange(width)[:, None] * setting.bins
    owners = np.repeat(np.arange(count), [len(sample.labels) for sample in samples])
    learned = np.flatnonzero(is_learned)
    checked = np.flatnonzero(~is_learned)
    places = _index_within_group(owners[learned])

    # Without random draws, a boosted tree that changes nothing is followed by copies of itself. A sample of few rows
    # soon *settles* like that, and only needs its copies grown if they are kept.
    can_settle = not keep and _uses_all_rows(setting) and setting.feature_share == 1
    is_settled = np.zeros(count, bool)

    lowest = np.full(count, np.inf)
    lowest_at = np.zeros(count)
    is_done = np.zeros(count, bool)
    errors = []
    gains = np.zeros((count, width))
    newest_gains = 0.0
    kept = []
    for tree in numbers:
        drawn, targets = _drawn(learned, places, setting, tree), _targets(
            labels, totals, setting
        )
        with np.errstate():
            np.setbufsize(_BUFFER_SIZE)
            nodes, leaves = _shape(
                bins, cells_of_rows, targets, owners, drawn, count, setting, tree
            )
        at = _take(leaves, drawn)
        counts, sums = (
            np.bincount(at, weights, len(nodes.owner))
            for weights in (None, _take(targets, drawn))
        )
        outputs = _node_outputs(nodes.owner, counts, sums, setting, tree)
        totals += _take(outputs, leaves)
        misses = _residuals(labels[checked], totals[checked], setting, tree)
        errors.append(np.bincount(owners[checked], misses**2, count))
        gained = np.bincount(
            nodes.owner * width + nodes.feature, nodes.gain, gains.size
        ).reshape(gains.shape)
        newest_gains = np.where(is_settled[:, None], newest_gains, gained)
        gains += newest_gains
        if can_settle and tree > 0:
            is_settled = np.bincount(nodes.owner, np.abs(outputs), count) == 0
        lowest_at[errors[-1] < lowest], lowest = tree, np.minimum(lowest, errors[-1])
        was_done = is_done
        is_done = is_settled | (tree - lowest_at >= patiences)
        if (is_done > was_done).any():
            goes_on = ~is_done[owners[learned]]
            learned = learned[goes_on]
            places = places[goes_on]
        if keep:
            kept.append(_group_nodes_by_sample(nodes, outputs))
    return (
        np.array(errors, float).T,
        gains,
        _build_ensembles(kept, count, setting) if keep else [],
    )


def compute_leaf_stats(
    samples: Sequence[Sample],
    earlier: Sequence[Ensemble],
    shapes: Ensemble,
    setting: BoostingParams | ForestParams,
    first: int,
) -> np.ndarray:
    """Let each sample fit the leaves of trees whose forks are given, and which are numbered from ``first``.

    Per node, the result has the rows of all samples, and the sum of each sample's output times its rows.
    """
    samples = [sample.where(sample.is_learned) for sample in samples]
    levels, labels, _, totals = _concat_samples(samples).after(earlier)
    owners = np.repeat(
        np.arange(len(samples)), [len(sample.labels) for sample in samples]
    )
    places = _index_within_group(owners)
    entries = (_targets(labels, totals, setting).astype(np.int64) << _SUM_SHIFT) + 1
    longest = places.max(initial=0) + 1
    result = np.zeros((2, len(shapes.jumps)))
    room = max(1 << min(setting.depth, _SIFTED_LEVELS), shapes.sizes.max())
    firsts = owners * room
    cell_owners = np.arange(len(samples)).repeat(room)
    for tree, (nodes, slots) in enumerate(shapes.on_levels().slots(levels), first):
        cells = np.zeros(len(cell_owners), np.int64)
        at = firsts + slots
        np.add.at(
            cells,
            at,
            (
                entries
                if _uses_all_rows(setting)
                else entries * _times(longest, setting, tree).take(places)
            ),
        )
        counts = cells & _COUNT_MASK
        outputs = _node_outputs(cell_owners, counts, cells >> _SUM_SHIFT, setting, tree)
        if isinstance(setting, BoostingParams):
            entries -= (outputs.astype(np.int64) << _SUM_SHIFT).take(at, mode="clip")
        for sums, values in zip(result, (counts.astype(float), counts * outputs)):
            np.add.at(sums, nodes, values.reshape(-1, room).sum(axis=0)[: len(nodes)])
    return result


def staged_errors(
    samples: Sequence[Sample],
    parts: Sequence[Ensemble],
    setting: BoostingParams | ForestParams,
) -> np.ndarray:
    """The squared error of all checked rows after each tree."""
    levels, labels, _, _ = _concat_samples(
        [sample.where(~sample.is_learned) for sample in samples]
    )
    totals = accumulate(
        outputs for part in parts for outputs in part.on_levels().each_output(levels)
    )
    return np.array(
        [
            np.sum(_residuals(labels, total, setting, tree) ** 2)
            for tree, total in enumerate(totals)
        ]
    )


def quantize(scaled: np.ndarray) -> np.ndarray:
    """The levels of robustly scaled values. NaN counts as the median."""
    with np.errstate(over="ignore"):
        return np.rint(
            QUANTIZATION_LEVELS
            / (1 + np.exp(-SIGMOID_STEEPNESS * np.where(np.isnan(scaled), 0, scaled)))
        ).astype(np.int16)


def _take(values: np.ndarray, places: np.ndarray, axis: int = -1) -> np.ndarray:
    """The values at some places, which all exist. Numpy takes them twice as fast in this mode."""
    return values.take(places, axis, mode="wrap")


def _concat_samples(samples: Sequence[Sample]) -> Sample:
    return Sample(*map(np.concatenate, zip(*samples)))


def _dequantize(levels: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(levels / (QUANTIZATION_LEVELS - levels)) / SIGMOID_STEEPNESS


def _index_within_group(owners: np.ndarray) -> np.ndarray:
    """Each entry's place among those of its owner."""
    return np.arange(len(owners)) - np.searchsorted(owners, owners)


def _targets(
    labels: np.ndarray, totals: np.ndarray, setting: BoostingParams | ForestParams
) -> np.ndarray:
    return labels if isinstance(setting, ForestParams) else labels - totals


def _residuals(
    labels: np.ndarray,
    totals: np.ndarray,
    setting: BoostingParams | ForestParams,
    tree: int,
) -> np.ndarray:
    return labels - (
        totals / (tree + 1) if isinstance(setting, ForestParams) else totals
    )


def _uses_all_rows(setting: BoostingParams | ForestParams) -> bool:
    return isinstance(setting, BoostingParams) and setting.row_share == 1


def _drawn(
    rows: np.ndarray,
    places: np.ndarray,
    setting: BoostingParams | ForestParams,
    tree: int,
) -> np.ndarray:
    """The rows that a tree learns from, each as often as it is drawn."""
    return (
        rows
        if _uses_all_rows(setting)
        else np.repeat(rows, _times(places.max(initial=0) + 1, setting, tree)[places])
    )


def _times(
    n_places: int, setting: BoostingParams | ForestParams, tree: int
) -> np.ndarray:
    """How often a tree draws the row at each place of a sample. The first row always counts."""
    luck = np.random.default_rng([SEED, tree]).random(n_places)
    times = (
        np.searchsorted(_POISSON_CDF, luck)
        if isinstance(setting, ForestParams)
        else (luck < setting.row_share).astype(int)
    )
    times[0] = max(times[0], 1)
    return times


def _node_outputs(
    owners: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    setting: BoostingParams | ForestParams,
    tree: int,
) -> np.ndarray:
    """Each node's output. Boosting goes part of the way to a leaf's mean, starting from the mean of all."""
    is_whole = isinstance(setting, ForestParams) or (
        tree == 0 and setting.whole_first_tree
    )
    means = sums / np.maximum(counts, 1)
    rate = 1 if is_whole else setting.rate
    start = (
        (np.bincount(owners, sums) / np.maximum(np.bincount(owners, counts), 1))[owners]
        if tree == 0
        else 0
    )
    return np.rint(start * (1 - rate) + rate * means) * (counts > 0)


def _shape(
    bins: np.ndarray,
    cells_of_rows: np.ndarray,
    targets: np.ndarray,
    owners: np.ndarray,
    drawn: np.ndarray,
    count: int,
    setting: BoostingParams | ForestParams,
    tree: int,
) -> tuple[_Nodes, np.ndarray]:
    """The forks of one tree for each of ``count`` samples, and the leaf that every row reaches.

    ``cells_of_rows`` has, by feature and row, the place of the row's bin in a node's histogram.
    """
    room = min(2 * len(drawn) + count, count << (setting.depth + 1))
    nodes = _Nodes(
        np.arange(room),
        np.zeros(room, int),
        np.full(room, _LAST_BIN),
        np.arange(room),
        np.zeros(room),
    )
    rows = np.arange(len(owners))
    targets = _take(targets, drawn).astype(np.int64)
    if not (is_forest := isinstance(setting, ForestParams)):
        large = _Histograms(cells_of_rows, drawn, targets, setting)
        tried = _sample_features_by_tree(len(bins), setting, tree)
        features = np.arange(len(bins))[tried]
    reached, first, end = owners, 0, count
    for depth in range(setting.depth):
        at = _take(reached, drawn)
        sizes = np.bincount(at, minlength=end)
        is_open = sizes >= 2 * setting.leaf_size
        is_open[:first] = False
        if not is_forest:
            if not depth:
                large.start(at, sizes)
            elif len(large.nodes):
                large.descend(at, sizes, nodes.low)
            if len(large.nodes):
                cuts, is_open[large.nodes] = (
                    _best_cuts(large.cells[:, tried], setting.leaf_size),
                    False,
                )
                nodes.cut(large.nodes[cuts.nodes], features[cuts.choices], cuts)

        (own,) = _take(is_open, at).nonzero()
        at = _take(at, own) - first
        others = _take(drawn, own)
        wanted = _take(targets, own)
        if len(own) and is_forest:
            by_node = _sample_features_by_node(
                len(bins), nodes.owner[first:end], tree, depth
            )
            best_cuts = (
                _find_histogram_splits
                if 2 * (end - first) * setting.bins <= len(own)
                else _cuts_by_sorting
            )
            cuts = best_cuts(
                _take(bins.ravel(), _take(by_node * len(rows), at) + others),
                at,
                wanted,
                setting,
            )
            nodes.cut(first + cuts.nodes, by_node[cuts.choices, cuts.nodes], cuts)
        elif len(own):
            cuts = _cuts_by_sorting(_take(bins[tried], others), at, wanted, setting)
            nodes.cut(first + cuts.nodes, features[cuts.choices], cuts)

        forks = first + nodes.gain[first:end].nonzero()[0]
        if not len(forks):
            break
        first, end = end, end + 2 * len(forks)
        nodes.low[forks], nodes.owner[first:end] = np.arange(
            first, end, 2
        ), nodes.owner[forks].repeat(2)
        own_bins = _take(
            bins.ravel(), _take(nodes.feature[:first] * len(rows), reached) + rows
        )
        reached = _take(nodes.low, reached) + (
            own_bins > _take(nodes.last_low_bin[:first].astype(np.uint8), reached)
        )
    return _Nodes(*(values[:end] for values in nodes)), reached


def _sample_features_by_tree(
    width: int, setting: BoostingParams, tree: int
) -> np.ndarray | slice:
    """The features that may cut the nodes of a boosted tree."""
    if (wanted := max(round(setting.feature_share * width), 1)) >= width:
        return slice(None)
    return np.sort(
        np.random.default_rng([SEED, tree, 1]).random(width).argsort()[:wanted]
    )


def _sample_features_by_node(
    width: int, owners: np.ndarray, tree: int, depth: int
) -> np.ndarray:
    """The features that may cut each node of a forest's level, as columns."""
    places = _index_within_group(owners)
    luck = np.random.default_rng([SEED, tree, depth + 1]).random(
        (places.max() + 1, width)
    )
    return luck.argsort(axis=1)[places, : round(math.sqrt(width))].T


def _find_histogram_splits(
    bins: np.ndarray,
    at: np.ndarray,
    targets: np.ndarray,
    setting: BoostingParams | ForestParams,
) -> _Splits:
    """The best cut of every node, from one array of the sums and counts by feature, node and bin."""
    cells = np.zeros((len(bins), at.max() + 1, setting.bins), np.int64)
    firsts = at * setting.bins
    entries = (targets << _SUM_SHIFT) + 1
    for histogram, own_bins in zip(cells.reshape(len(bins), -1), bins):
        np.add.at(histogram, firsts + own_bins, entries)
    return _best_cuts(cells.cumsum(axis=2).swapaxes(0, 1), setting.leaf_size)


def _best_cuts(cells: np.ndarray, leaf_size: int) -> _Splits:
    """The best cuts, given the sums and counts by node and feature, up to every bin."""
    flat = cells.reshape(len(cells), -1)
    together = _SCAN_CHUNK_CELLS // cells[0].size + 1
    is_promising = [
        _candidate_split_mask(flat[first : first + together], leaf_size)
        for first in range(0, len(flat), together)
    ]
    places = np.flatnonzero(np.concatenate(is_promising))
    at = places // flat.shape[1]
    low = _take(flat.ravel(), places)
    n_all = (flat[:, -1] & _COUNT_MASK).astype(float)
    n_low = (low & _COUNT_MASK).astype(float)
    strays = (low >> _SUM_SHIFT) - np.rint(
        n_low * _take((flat[:, -1] >> _SUM_SHIFT) / np.maximum(n_all, 1), at)
    )
    gains = _gains(strays, n_low, _take(n_all, at), leaf_size)
    starts = at.searchsorted(np.arange(len(flat)))
    best = np.maximum.reduceat(gains, starts)
    (nodes,) = best.nonzero()
    ranks = np.where(gains == _take(best, at), n_low * flat.size + places, np.inf)
    sizes, places = np.divmod(
        np.minimum.reduceat(ranks, starts)[nodes].astype(int), flat.size
    )
    _, choices, last_low_bins = np.unravel_index(places, cells.shape)
    first_high_bins = (cells[nodes, choices] & _COUNT_MASK > sizes[:, None]).argmax(
        axis=1
    )
    return _Splits(
        nodes,
        choices,
        (last_low_bins + first_high_bins - 1) // 2,
        (best * n_all)[nodes],
    )


def _candidate_split_mask(cells: np.ndarray, leaf_size: int) -> np.ndarray:
    """Which cells, given as a row per node, may hold the best cut of their node.

    Single precision rules out the others cheaply. The bar is lowered by more than its rounding can add up to.
    """
    whole = cells[:, -1:]
    n_low = cells.astype(np.int32)
    n_low &= _COUNT_MASK
    n_low = n_low.astype(np.float32)
    strays = cells.astype(np.float32)
    n_all = np.maximum(n_low[:, -1:], 2)
    spare = n_low * (whole / np.maximum(n_low[:, -1:], 1)).astype(np.float32)
    strays -= spare
    strays *= strays
    pairs = np.subtract(n_all, n_low, out=spare)
    if leaf_size > 1:
        strays *= np.minimum(n_low, pairs) >= leaf_size
    pairs *= n_low
    # This is the divisor where one side is empty. It lowers no real cut's gain by as much as a thousandth.
    fewest = (n_all - 1) / 1024
    pairs += fewest
    strays /= pairs
    error = (np.abs(whole) / (1 << 21) + (1 << _SUM_SHIFT)) / np.sqrt(fewest)
    bar = (
        np.maximum(0.999 * np.sqrt(strays.max(axis=1, keepdims=True)) - 2 * error, 0)
        ** 2
    )
    return strays >= bar.astype(np.float32)


def _cuts_by_sorting(
    bins: np.ndarray,
    at: np.ndarray,
    targets: np.ndarray,
    setting: BoostingParams | ForestParams,
) -> _Splits:
    """The same cuts for nodes that have fewer rows than bins. Sorting leaves the empty bins out.

    At one place of a node's sorted rows, all features have equally many low rows. The feature whose sum strays farthest
    from its share of the node's total gains most there, so only its gain is worked out.
    """
    counts = np.bincount(at)
    (nodes,), ranks = counts.nonzero(), (counts > 0).cumsum() - 1
    counts = counts[nodes]
    starts = counts.cumsum() - counts

    # A key holds a row's node above its bin, and its bin above its number. Short keys are sorted faster.
    row_bits = (len(at) - 1).bit_length()
    bin_bits = (setting.bins - 1).bit_length()
    kind = np.uint32 if len(nodes) << (bin_bits + row_bits) <= 1 << 32 else np.int64
    keys = np.left_shift(bins, row_bits, dtype=kind)
    keys += (_take(ranks << (bin_bits + row_bits), at) + np.arange(len(at))).astype(
        kind
    )
    keys.sort(axis=1)
    rows = (keys & ((1 << row_bits) - 1)).astype(np.int64)
    strays = _take(targets, rows).cumsum(axis=1, out=rows)
    keys >>= row_bits

    own = (keys[0] >> bin_bits).astype(int)
    through = strays[0, starts + counts - 1]
    before = np.concatenate([[0], through[:-1]])
    n_low = np.arange(1.0, len(at) + 1) - _take(starts.astype(float), own)
    n_all = _take(counts.astype(float), own)
    strays -= np.rint(n_low * _take((through - before) / counts, own)).astype(
        np.int64
    ) + _take(before, own)
    np.abs(strays, out=strays).ravel()[:-1] *= (
        keys.ravel()[1:] != keys.ravel()[:-1]
    ).view(np.uint8)

    gains = _gains(strays.max(axis=0).astype(float), n_low, n_all, setting.leaf_size)
    best = np.maximum.reduceat(gains, starts)
    (hits,), (useful,) = (gains == _take(best, own)).nonzero(), best.nonzero()
    places = hits[hits.searchsorted(starts[useful])]
    choices = _take(strays, places).argmax(axis=0)
    midway = (keys[choices, places].astype(int) + keys[choices, places + 1] - 1) // 2
    return _Splits(
        nodes[useful], choices, midway & ((1 << bin_bits) - 1), (best * counts)[useful]
    )


def _gains(
    strays: np.ndarray, n_low: np.ndarray, n_all: np.ndarray, leaf_size: int
) -> np.ndarray:
    """Turn how far the sums below some cuts stray into the squared error that each removes, per row of its node."""
    strays *= strays
    pairs = n_all - n_low
    pairs *= n_low
    if leaf_size > 1:
        strays *= pairs >= leaf_size * np.maximum(n_all - leaf_size, leaf_size)
    # Where one side is empty the sum strays by nothing, and any divisor but zero will do.
    pairs += 1e-30
    strays /= pairs
    return strays


def _group_nodes_by_sample(nodes: _Nodes, outputs: np.ndarray) -> np.ndarray:
    """The owner, feature, last low bin, jump and output of the nodes, with each sample's tree in one piece."""
    order = nodes.owner.argsort(kind="stable")
    moved = np.empty_like(order)
    moved[order] = np.arange(len(order))
    return np.array(
        [
            nodes.owner,
            nodes.feature,
            nodes.last_low_bin,
            moved[nodes.low] - moved,
            outputs,
        ],
        "i4",
    )[:, order]


def _build_ensembles(
    trees: Sequence[np.ndarray], count: int, setting: BoostingParams | ForestParams
) -> list[Ensemble]:
    sizes = np.array(
        [np.bincount(nodes[0], minlength=count) for nodes in trees], np.int32
    ).T
    nodes = np.concatenate(trees, axis=1)
    _, features, last_low_bins, jumps, outputs = nodes[
        :, nodes[0].argsort(kind="stable")
    ]
    last_levels = (
        np.arange(1, _LAST_BIN + 2) * (QUANTIZATION_LEVELS + 1) - 1
    ) // setting.bins
    thresholds = _dequantize(np.minimum(last_levels + 0.5, QUANTIZATION_LEVELS))[
        last_low_bins
    ]
    cuts = sizes.sum(axis=1).cumsum()[:-1]
    return list(
        map(
            Ensemble,
            sizes,
            *(
                np.split(values, cuts)
                for values in (features, thresholds, jumps, outputs)
            ),
        )
    )
