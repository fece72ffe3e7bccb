"""Ratio and correlation expressions that handle empty and constant input safely."""

# A range below this is treated as floating-point noise around a constant.
_MIN_SPREAD = 1e-12


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 where the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def logistic(margin: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; null if either is constant."""

    def has_variance(column: str, other: str) -> str:
        paired = f"IF({other} IS NULL, NULL, {column})"
        return f"max({paired}) - min({paired}) > {_MIN_SPREAD}"

    pearson_r = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return f"IF({has_variance(x, y)} AND {has_variance(y, x)}, {pearson_r}, NULL)"


def indicator_correlation(
    total: str, count_a: str, count_b: str, count_both: str
) -> str:
    """Compute the Pearson correlation of two 0/1 variables from counts; null if either is constant.

    The products use decimals because they overflow 64 bits at about three billion rows.
    """

    def multiply(left: str, right: str) -> str:
        return f"CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0))"

    covariance = f"double({multiply(total, count_both)} - {multiply(count_a, count_b)})"
    variance_product = (
        f"double({count_a}) * ({total} - {count_a}) * {count_b} * ({total} - {count_b})"
    )
    return f"try_divide({covariance}, sqrt({variance_product}))"


# Classification metrics over the counts tp, fp, fn and tn, with death as the positive class.
CASES = "(tp + fp + fn + tn)"
ACCURACY = f"try_divide(tp + tn, {CASES})"
PRECISION = ratio_or_zero("tp", "tp + fp")
RECALL = ratio_or_zero("tp", "tp + fn")
SPECIFICITY = ratio_or_zero("tn", "tn + fp")
F1 = ratio_or_zero("2 * tp", "2 * tp + fp + fn")
