"""Tail probabilities and critical values.

Special functions are called through `java_method` from Apache Commons Math, which ships with Spark, so
computing a p-value needs no Python worker. Arguments are column names or SQL expressions.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import expr

SIGNIFICANCE_LEVEL = 0.05

# Above this many degrees of freedom, the chi-square limit is more accurate than the incomplete beta function near 1.
_LARGE_DF = 1e8
_NEWTON_STEPS = 4


def _special_function_sql(function: str, *args: str) -> str:
    class_name, method = function.split(".")
    args_sql = ", ".join(f"double({arg})" for arg in args)
    return f"double(java_method('org.apache.commons.math3.special.{class_name}', '{method}', {args_sql}))"


def _f_survival_sql(statistic: str, df1: str, df2: str) -> str:
    f = f"({statistic})"
    d1 = f"({df1})"
    d2 = f"({df2})"
    exact = _special_function_sql(
        "Beta.regularizedBeta", f"{d2} / ({d2} + {d1} * {f})", f"{d2} / 2", f"{d1} / 2"
    )
    asymptotic = _special_function_sql(
        "Gamma.regularizedGammaQ", f"{d1} / 2", f"{d1} * least({f}, 1e6) / 2"
    )
    return f"CASE WHEN {f} >= 0 AND {d1} > 0 AND {d2} > 0 THEN if({d2} > {_LARGE_DF}d, {asymptotic}, {exact}) END"


def f_tail(statistic: str, df1: str, df2: str) -> Column:
    """Return the survival function (upper-tail probability) of the F distribution.

    The result is null if the statistic is null or negative, or if the degrees of freedom are not positive.
    """
    return expr(_f_survival_sql(statistic, df1, df2))


def t_two_sided(statistic: str, dof: str) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_tail(f"pow({statistic}, 2)", "1", dof)


def correlation_p_value(r: str, n: str) -> Column:
    """Return the two-sided p-value of Pearson's r over n pairs, or 0 for a perfect correlation."""
    dof = f"({n}) - 2"
    return f_tail(
        f"if(abs({r}) >= 1, double('inf'), ({dof}) * pow({r}, 2) / (1 - pow({r}, 2)))",
        "1",
        dof,
    )


def chi_square_tail(statistic: str, dof: str) -> Column:
    survival_sql = _special_function_sql(
        "Gamma.regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
    )
    return expr(f"CASE WHEN ({statistic}) >= 0 AND ({dof}) > 0 THEN {survival_sql} END")


def normal_cdf(z: str) -> Column:
    return expr(
        f"CASE WHEN ({z}) IS NOT NULL THEN {_special_function_sql('Erf.erfc', f'-({z}) / sqrt(2)')} / 2 END"
    )


def normal_quantile(p: str) -> Column:
    """Return the standard normal quantile (inverse CDF) at probability `p`."""
    return expr(
        f"CASE WHEN ({p}) IS NOT NULL THEN sqrt(2) * {_special_function_sql('Erf.erfInv', f'2 * ({p}) - 1')} END"
    )


def z_critical(level: float) -> float:
    """Return the two-sided standard normal critical value for the confidence `level`."""
    if not 0 < level < 1:
        raise ValueError(f"an interval level lies between 0 and 1, not at {level}")
    return NormalDist().inv_cdf((1 + level) / 2)


def t_critical(level: float, dof: str) -> Column:
    """Return the two-sided Student's t critical value for the confidence `level`.

    Uses closed forms for one and two degrees of freedom. Otherwise, Newton's method refines the expansion
    in Abramowitz and Stegun (1964), 26.7.5.
    """
    z, n = z_critical(level), f"double({dof})"
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    ]
    initial_guess = " + ".join(
        f"{term}d / pow({n}, {power})" for power, term in enumerate([z, *terms])
    )
    log_gamma_ratio = f"{_special_function_sql('Gamma.logGamma', f'({n} + 1) / 2')} - {_special_function_sql('Gamma.logGamma', f'{n} / 2')}"
    density = f"exp({log_gamma_ratio} - ({n} + 1) / 2 * log1p(t * t / {n})) / sqrt({n} * pi())"
    newton_step = (
        f"t + ({_f_survival_sql('t * t', '1', n)} - {1 - level}d) / (2 * {density})"
    )
    return expr(f"""
        CASE WHEN {n} = 1 THEN {math.tan(math.pi * level / 2)}d
             WHEN {n} = 2 THEN {level * math.sqrt(2 / (1 - level**2))}d
             WHEN {n} > 10000 THEN {initial_guess}
             WHEN {n} > 2 THEN aggregate(sequence(1, {_NEWTON_STEPS}), {initial_guess}, (t, i) -> {newton_step})
        END""")
