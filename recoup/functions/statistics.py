"""Test statistics as column expressions, so any number of tests can run in a single projection."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    lit,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
)

from recoup.functions.numeric import ColumnOrName, as_column

Z_95 = 1.96
Z_POWER_80 = 0.8416
CHI_SQUARE_95 = 3.841459

_SERIES_LIMIT = 9.0
_NUM_TERMS = 60


@dataclass(frozen=True)
class ResponseTable:
    """A 2x2 contingency table of arm by response. Cells are doubles because their products overflow a bigint."""

    control_yes: Column
    control_no: Column
    treatment_yes: Column
    treatment_no: Column

    @classmethod
    def from_counts(
        cls,
        control_rows: ColumnOrName = "control_rows",
        treatment_rows: ColumnOrName = "treatment_rows",
        control_responders: ColumnOrName = "control_responders",
        treatment_responders: ColumnOrName = "treatment_responders",
    ) -> "ResponseTable":
        control_yes = as_column(control_responders).cast("double")
        treatment_yes = as_column(treatment_responders).cast("double")
        return cls(
            control_yes,
            as_column(control_rows) - control_yes,
            treatment_yes,
            as_column(treatment_rows) - treatment_yes,
        )

    @property
    def total(self) -> Column:
        return (
            self.control_yes + self.control_no + self.treatment_yes + self.treatment_no
        )

    @property
    def control_rate(self) -> Column:
        return try_divide(self.control_yes, self.control_yes + self.control_no)

    @property
    def treatment_rate(self) -> Column:
        return try_divide(self.treatment_yes, self.treatment_yes + self.treatment_no)

    @property
    def lift(self) -> Column:
        return self.treatment_rate - self.control_rate

    @property
    def lift_variance(self) -> Column:
        """The squared standard error of the lift."""
        control_var = try_divide(
            self.control_yes * self.control_no,
            (self.control_yes + self.control_no) ** 3,
        )
        treatment_var = try_divide(
            self.treatment_yes * self.treatment_no,
            (self.treatment_yes + self.treatment_no) ** 3,
        )
        return control_var + treatment_var

    @property
    def favours_treatment(self) -> Column:
        """The numerator of the treatment-to-control odds ratio."""
        return self.treatment_yes * self.control_no

    @property
    def favours_control(self) -> Column:
        """The denominator of the treatment-to-control odds ratio."""
        return self.treatment_no * self.control_yes

    @property
    def margin_product(self) -> Column:
        return (
            (self.control_yes + self.control_no)
            * (self.treatment_yes + self.treatment_no)
            * (self.control_yes + self.treatment_yes)
            * (self.control_no + self.treatment_no)
        )

    @property
    def chi_square(self) -> Column:
        """Pearson's chi-square statistic with Yates' continuity correction; null if any marginal total is 0."""
        total = self.total
        corrected_diff = greatest(
            F.abs(self.favours_treatment - self.favours_control) - total / 2, lit(0.0)
        )
        return try_divide(
            total * (corrected_diff * corrected_diff), self.margin_product
        )


def chi_square_p_value(statistic: ColumnOrName) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with one degree of freedom.

    Spark has no error function, so the normal tail is evaluated with a power series near zero and
    a continued fraction elsewhere (Abramowitz and Stegun, 26.2.11 and 26.2.14).
    """
    x = as_column(statistic)
    z = sqrt(x)
    twice_density = exp(x / -2) * math.sqrt(2 / math.pi)
    descending_indices = sequence(lit(_NUM_TERMS), lit(1))
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, k: 1 + acc * x / (2 * k + 1)
    )
    continued_fraction = aggregate(descending_indices, z, lambda acc, k: z + k / acc)
    return when(x < _SERIES_LIMIT, 1 - twice_density * z * series).otherwise(
        twice_density / continued_fraction
    )


def normal_cdf(z: ColumnOrName) -> Column:
    """Evaluate the standard normal cumulative distribution function at ``z``."""
    z = as_column(z)
    return 0.5 + signum(z) * (1 - chi_square_p_value(z * z)) / 2
