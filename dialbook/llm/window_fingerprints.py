"""SimHash fingerprints for every sliding word window of a text, using native column expressions.

A fingerprint is the bitwise majority of its word hashes. Counting each of the 64 bits separately
would be far too slow with a window at every word. Instead, the counters are bit-sliced: each binary
digit is a bigint covering all 64 bit positions, and addition uses AND, OR and XOR. This takes about
five operations per word, and each longer window reuses the counts of the previous size.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sizes in words. Each gives an odd number of votes, which rules out ties. More or larger windows
# would push the generated method past the JVM's size limit for compilation.
WINDOW_SIZES = (1, 2, 4, 8, 14, 20, 28, 38, 48)
_SHORT_WORD_BYTES = 3


def with_window_fingerprints(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode each row into one row per window, adding ``start``, ``size`` and ``fingerprint``.

    Short words are common enough to make unrelated windows look similar, so each is hashed with
    the next word. A window's last word therefore has no vote, except in single-word windows.

    Reduce the windows before any shuffle: until then they share the source row's arrays.

    :param texts: DataFrame with a ``words`` array column.
    :param sizes: a subset of ``WINDOW_SIZES``, in ascending order.
    """
    next_word_expr = (
        f"if(octet_length(word) <= {_SHORT_WORD_BYTES}, get(words, n + 1), null)"
    )
    hashes = F.expr(f"transform(words, (word, n) -> xxhash64(word, {next_word_expr}))")
    windows = texts.withColumn("hashes", hashes).selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {sizes[0]}, 0))) AS start"
    )
    layers, majority_exprs = _build_majority_exprs(
        [size - 1 for size in sizes if size > 1]
    )
    if sizes[0] == 1:
        majority_exprs.insert(0, "xxhash64(get(words, start))")
    for layer in layers:
        windows = windows.selectExpr("*", *layer)
    explode_expr = (
        f"posexplode(array({', '.join(majority_exprs)})) AS (size_number, fingerprint)"
    )
    size = F.lit(list(sizes))[F.col("size_number")]
    return (
        windows.selectExpr(*texts.columns, "start", explode_expr)
        .select(*texts.columns, "start", size.alias("size"), "fingerprint")
        .filter("start + size <= size(words)")
    )


def _build_majority_exprs(sizes: Sequence[int]) -> tuple[list[list[str]], list[str]]:
    """Return layers of aliased adder expressions and a bitwise majority expression per size.

    Each layer depends only on earlier layers.

    :param sizes: vote counts, where the votes are consecutive ``hashes`` beginning at ``start``.
    """
    layers: dict[int, list[str]] = defaultdict(list)
    # Pending terms per binary digit, each paired with the first layer that can reference it.
    terms: dict[int, list[tuple[int, str]]] = defaultdict(list)

    def register_expr(expression: str, layer: int) -> tuple[int, str]:
        name = f"digit_{layer}_{len(layers[layer])}"
        layers[layer].append(f"{expression} AS {name}")
        return layer + 1, name

    majority_exprs = []
    for prev_size, size in zip([0, *sizes], sizes):
        terms[0] += [
            (0, f"coalesce(get(hashes, start + {n}), 0L)")
            for n in range(prev_size, size)
        ]
        for digit in range(size.bit_length()):
            while len(terms[digit]) > 1:
                pending = sorted(terms[digit])
                (_, a), (_, b), (_, c) = [*pending, (0, "0L")][:3]
                layer = max(pending[:3])[0]
                terms[digit] = [
                    *pending[3:],
                    register_expr(f"({a} ^ {b}) ^ {c}", layer),
                ]
                if digit + 1 < size.bit_length():
                    terms[digit + 1].append(
                        register_expr(f"({a} & {b}) | (({a} ^ {b}) & {c})", layer)
                    )
        digits = [terms[digit][0][1] for digit in range(size.bit_length())]
        majority_exprs.append(_count_at_least_expr(digits, size // 2 + 1))
    return [layers[layer] for layer in sorted(layers)], majority_exprs


def _count_at_least_expr(digits: Sequence[str], threshold: int) -> str:
    """Build a bitmask expression for the bit positions whose count is at least ``threshold``.

    :param digits: the binary digits of the counts, least significant first.
    """
    mask_expr = None
    for position, digit in enumerate(digits):
        if threshold >> position & 1:
            mask_expr = f"({digit} & {mask_expr})" if mask_expr else digit
        elif mask_expr:
            mask_expr = f"({digit} | {mask_expr})"
    return mask_expr
