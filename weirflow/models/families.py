"""Model families, their hyperparameters and search grids, and the training budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import product

SEED = 42

AUTO = "auto"
DEFAULT_FAMILY = "boosted"

# Families that are refitted with early stopping on the validation set.
EARLY_STOPPING_FAMILIES = ("boosted", "recurrent")

# Limits imposed by the bit-packed integers used in tree training.
MAX_BINS = 256
MAX_SHARD_ROWS = 65_536

# Maps each model type accepted in a request to its family.
FAMILY_BY_MODEL_TYPE = {
    "catboost": "boosted",
    "xgboost": "boosted_subsampled",
    "lightboost": "boosted_min_leaf",
    "lightgbm": "boosted_min_leaf",
    "rf": "forest",
    "lstm": "recurrent",
    "auto": AUTO,
}


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees with squared error. Rows and features are subsampled per tree."""

    trees: int
    depth: int
    rate: float
    bins: int = 32
    row_share: float = 1.0
    feature_share: float = 1.0
    leaf_size: int = 1
    # Give the first tree full weight, as in MLlib. Otherwise start from the mean label and apply shrinkage to it too.
    whole_first_tree: bool = False


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest that considers ``sqrt(n_features)`` features at each split."""

    trees: int
    depth: int
    leaf_size: int = 2
    bins: int = 32


@dataclass(frozen=True)
class RecurrentParams:
    """Hyperparameters for a stacked LSTM with a linear head on the last time step."""

    units: int = 64
    layers: int = 2
    rate: float = 0.001
    epochs: int = 80
    batch_size: int = 32
    dropout: float = 0.2


Hyperparams = BoostingParams | ForestParams | RecurrentParams

# Default hyperparameters per family, in the order in which ``auto`` tries the families.
DEFAULT_HYPERPARAMS: Mapping[str, Hyperparams] = {
    "recurrent": RecurrentParams(),
    "boosted_subsampled": BoostingParams(
        trees=400, depth=5, rate=0.05, row_share=0.9, feature_share=0.9
    ),
    "boosted": BoostingParams(trees=500, depth=6, rate=0.05, bins=128),
    "boosted_min_leaf": BoostingParams(
        trees=400, depth=5, rate=0.05, row_share=0.9, feature_share=0.9, leaf_size=20
    ),
    "forest": ForestParams(trees=400, depth=12),
}

# Default grid search values per family.
DEFAULT_GRIDS: Mapping[str, Mapping[str, Sequence[float]]] = {
    "recurrent": {
        "units": (64, 128),
        "layers": (2, 3),
        "rate": (0.001, 0.005),
        "epochs": (60, 80),
    },
    "boosted_subsampled": {"rate": (0.05, 0.1), "depth": (5, 6)},
    "boosted": {"depth": (5, 6, 7), "rate": (0.03, 0.05, 0.1), "trees": (400, 500)},
    "boosted_min_leaf": {"rate": (0.05, 0.1), "depth": (5, 6)},
    "forest": {"depth": (10, 12)},
}

# Search grid for the legacy record format.
LEGACY_GRID = {"depth": (3, 4, 5), "rate": (0.04, 0.06), "trees": (200, 300)}


def resolve_family(name: str) -> str:
    """Resolve a case-insensitive family name or model type to its family."""
    family = FAMILY_BY_MODEL_TYPE.get(name.lower(), name.lower())
    if family != AUTO and family not in DEFAULT_HYPERPARAMS:
        raise ValueError(f"Unknown model family: {name!r}")
    return family


def families_to_try(family: str) -> list[str]:
    return list(DEFAULT_HYPERPARAMS) if family == AUTO else [family]


def get_iterations(setting: Hyperparams) -> int:
    """Return the number of trees or epochs. Training is incremental, so one fit also covers all smaller counts."""
    return setting.epochs if isinstance(setting, RecurrentParams) else setting.trees


def with_iterations(setting: Hyperparams, n_iter: int) -> Hyperparams:
    return (
        replace(setting, epochs=n_iter)
        if isinstance(setting, RecurrentParams)
        else replace(setting, trees=n_iter)
    )


def can_be_fitted(setting: Hyperparams) -> bool:
    values = {
        name: value
        for name, value in asdict(setting).items()
        if not isinstance(value, bool)
    }
    return (
        0 <= values.pop("dropout", 0) < 1
        and min(values.values()) > 0
        and values.get("bins", 0) <= MAX_BINS
    )


@dataclass(frozen=True)
class TrainingBudget:
    """Training limits and search options. By default, every family uses its full iteration count and grid."""

    max_trees: int | None = None
    max_epochs: int | None = None
    # Per-family overrides of the default grids.
    grids: Mapping[str, Mapping[str, Sequence[float]]] = field(default_factory=dict)
    # Boosted model used for importance-based feature selection. None keeps all features.
    selector: BoostingParams | None = DEFAULT_HYPERPARAMS["boosted"]
    # Stop boosting after this many trees without an improvement in validation error.
    patience: int = 50
    # Stop refitting a tuned network after this many epochs without an improvement.
    patience_epochs: int = 10
    # Successive halving: from this epoch on, each evaluation prunes the worse half of the networks. None disables it.
    race_from: int | None = 2
    # Approximate number of rows (or sequences, for networks) per training set shard.
    shard_rows: int = 8_192
    shard_sequences: int = 2_048
    # Cross-validation metric that the search optimises: ``mse`` or ``r2``.
    scoring: str = "mse"
    # The split on which ``auto`` compares families. With ``validation`` the test metrics stay unbiased.
    choose_on: str = "test"

    def __post_init__(self) -> None:
        if self.scoring not in ("mse", "r2") or self.choose_on not in (
            "test",
            "validation",
        ):
            raise ValueError(
                "scoring must be mse or r2, and choose_on must be test or validation."
            )
        if not 0 < self.shard_rows <= MAX_SHARD_ROWS:
            raise ValueError(f"shard_rows must lie between 1 and {MAX_SHARD_ROWS}.")

    def sized(self, setting: Hyperparams) -> Hyperparams:
        """Cap the iteration count. If that leaves boosting too few trees to converge, give the first full weight."""
        limit = (
            self.max_epochs if isinstance(setting, RecurrentParams) else self.max_trees
        )
        if not limit or get_iterations(setting) <= limit:
            return setting
        if isinstance(setting, BoostingParams) and limit * setting.rate < 1:
            setting = replace(setting, whole_first_tree=True)
        return with_iterations(setting, limit)

    def default(self, family: str) -> Hyperparams:
        return self.sized(DEFAULT_HYPERPARAMS[family])

    def settings(self, family: str) -> list[Hyperparams]:
        """Return the deduplicated grid search candidates, with the grid's last parameter varying fastest."""
        grid = self.grids.get(family, DEFAULT_GRIDS[family])
        candidates = (
            replace(DEFAULT_HYPERPARAMS[family], **dict(zip(grid, values)))
            for values in product(*grid.values())
        )
        return list(dict.fromkeys(map(self.sized, candidates)))


def find_early_stopping_point(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best tree count and the count at which training stops, given the validation error after each tree."""
    best_iteration = 1
    for iteration, error in enumerate(errors, start=1):
        if error < errors[best_iteration - 1]:
            best_iteration = iteration
        if iteration - best_iteration >= patience:
            return best_iteration, iteration
    return best_iteration, len(errors)


def is_important(importances: Sequence[float]) -> list[bool]:
    """Return a mask of the features with at least the mean importance. The top feature is always included."""
    threshold = min(sum(importances) / len(importances), max(importances))
    return [bool(importance >= threshold) for importance in importances]
