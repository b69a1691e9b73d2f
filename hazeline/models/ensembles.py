"""Tree ensemble hyperparameters and the schema for fitted trees."""

from dataclasses import dataclass, replace

from hazeline.vocabulary import SEED

# One row per tree. A boosted model predicts the sum of its tree outputs, each multiplied by ``weight``; forest trees
# have a null weight and are averaged. ``gains`` is the reduction in squared error per feature.
# The last two arrays store the nodes in breadth-first order. The value is the prediction for a leaf and the split
# threshold for an internal node. Rows with feature >= threshold go to the right child, all others to the left.
TREE_COLUMNS = (
    "tree_no int, weight double, n_train bigint, features array<string>, gains array<double>, "
    "node_features array<smallint>, node_values array<double>"
)
LEAF = -1

# The root is node 1 and node i has children 2i and 2i + 1, so node IDs still fit in 31 bits at this depth.
MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a squared-error tree ensemble: boosted if ``learning_rate`` is set, otherwise averaged.

    Trees are numbered from 1; a boosted model also has a tree 0, a single leaf that predicts the mean label.
    ``max_features`` is the number of features sampled per split, or ``None`` to use all of them. With ``bootstrap``,
    each tree weights every row by a Poisson-distributed count with mean 1.
    """

    n_trees: int = 1
    max_depth: int = MAX_DEPTH
    min_leaf: int = 1
    min_split: int = 2
    max_features: int | None = None
    bootstrap: bool = False
    learning_rate: float | None = None
    seed: int = SEED

    def __post_init__(self):
        if (
            min(
                self.n_trees,
                self.min_leaf,
                1 if self.max_features is None else self.max_features,
            )
            < 1
        ):
            raise ValueError("n_trees, min_leaf and max_features must be at least 1")
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 0 and {MAX_DEPTH}")
        if self.bootstrap and self.boosted:
            raise ValueError(
                "boosted trees are fitted on all rows, not on bootstrap samples"
            )

    @property
    def boosted(self) -> bool:
        """Whether each tree is fitted to the residuals of the preceding trees."""
        return self.learning_rate is not None

    @property
    def family(self) -> "TreeSettings":
        """Normalised settings used to group candidates that can be derived from a single fit.

        A smaller ensemble is a prefix of a larger one. In a forest, a larger ``min_split`` only stops growth earlier,
        and a larger ``min_leaf`` only changes the subtrees at splits that violate it.
        """
        return (
            replace(self, n_trees=1)
            if self.boosted
            else replace(self, n_trees=1, min_leaf=1, min_split=2)
        )

    def weight(self, tree_no: int) -> float | None:
        """Return a boosted tree's weight in the prediction, or ``None`` for averaged trees."""
        return self.learning_rate if tree_no else 1.0


SINGLE_TREE = TreeSettings()
SHALLOW_BOOSTING = TreeSettings(n_trees=100, max_depth=3, learning_rate=0.1)
# max_features=7 is roughly the square root of the 55 features in the full feature set.
DEEP_BOOSTING = TreeSettings(
    n_trees=200, min_leaf=4, min_split=4, max_features=7, learning_rate=0.1
)
FOREST = TreeSettings(
    n_trees=200, min_leaf=4, min_split=4, max_features=7, bootstrap=True
)
