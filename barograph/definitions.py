"""Stress index definitions: source labels and codes, component signs and weights."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class LabelRule:
    """Matching rule for the headline label of a cube dimension.

    Exact matches on ``preferred`` take priority, in the order given. Otherwise a label matches if it
    contains one of ``phrases`` as a substring or one of ``whole_words`` on word boundaries, ignoring case.
    """

    preferred: tuple[str, ...] = ()
    phrases: tuple[str, ...] = ()
    whole_words: tuple[str, ...] = ()


@dataclass(frozen=True)
class Component:
    """An index input: a panel column and the sign that makes higher values indicate more stress."""

    name: str
    column: str
    sign: int
    group: str
    title: str

    @property
    def z_column(self) -> str:
        return f"z_{self.name}"


@dataclass(frozen=True)
class IndexDefinition:
    """A composite index: the weighted sum of sub-indices, each the mean z-score of a group of components."""

    name: str
    components: tuple[Component, ...]
    group_weights: Mapping[str, float]

    def members(self, group: str) -> list[Component]:
        return [component for component in self.components if component.group == group]

    def without(self, name: str) -> "IndexDefinition":
        """Return a copy without the named component, redistributing its weight within its group."""
        return replace(
            self,
            components=tuple(
                component for component in self.components if component.name != name
            ),
        )

    def weight(self, component: Component) -> float:
        """Return the effective weight of a component's z-score in the overall index."""
        return self.group_weights[component.group] / len(self.members(component.group))

    def group_columns(self, group: str) -> list[str]:
        """Return a group's z-score column names, followed by its sub-index column name."""
        return [*(member.z_column for member in self.members(group)), group]

    @property
    def z_columns(self) -> list[str]:
        return [component.z_column for component in self.components]

    @property
    def index_columns(self) -> list[str]:
        """The sub-index column names, followed by the overall index column name."""
        return [*self.group_weights, self.name]

    @property
    def columns(self) -> list[str]:
        """All score column names, ordered by group, with the overall index last."""
        return [
            *(
                name
                for group in self.group_weights
                for name in self.group_columns(group)
            ),
            self.name,
        ]


MACRO_INDEX_NAME = "macro_stress_index"
FINANCIAL_INDEX_NAME = "financial_stress_index"
OVERALL_INDEX_NAME = "overall_stress_index"

# The published index: four macroeconomic and three financial components, with the groups weighted 60/40.
STRESS_INDEX = IndexDefinition(
    name=OVERALL_INDEX_NAME,
    components=(
        Component(
            "cpi_stress", "cpi_inflation_yoy_pct", 1, MACRO_INDEX_NAME, "Inflation"
        ),
        Component(
            "unemp_stress",
            "unemployment_rate_sa_pct",
            1,
            MACRO_INDEX_NAME,
            "Unemployment",
        ),
        Component(
            "gdp_stress", "real_gdp_growth_mom_pct", -1, MACRO_INDEX_NAME, "GDP growth"
        ),
        Component(
            "cci_stress",
            "consumer_confidence_index",
            -1,
            MACRO_INDEX_NAME,
            "Confidence",
        ),
        Component(
            "policy_stress", "policy_rate_pct", 1, FINANCIAL_INDEX_NAME, "Policy rate"
        ),
        Component(
            "slope_stress",
            "yield_curve_slope_10y_2y_pct",
            -1,
            FINANCIAL_INDEX_NAME,
            "Yield slope",
        ),
        Component("vix_stress", "vix_monthly", 1, FINANCIAL_INDEX_NAME, "Volatility"),
    ),
    group_weights={MACRO_INDEX_NAME: 0.6, FINANCIAL_INDEX_NAME: 0.4},
)

# An index or z-score above this level signals stress.
STRESS_THRESHOLD = 1.0

# Maximum offset in months, in either direction, for lead-lag analysis.
MAX_LAG = 24

# Minimum sample size in months for reliable moments, correlations and model fits.
MIN_MONTHS = 24

# Inclusive start date for confidence, policy rate and bond yield data.
HISTORY_START = date(1990, 1, 1)

# Date formats used by providers. Ambiguous dates are parsed with the first matching format.
PROVIDER_DATE_FORMATS = tuple(
    f"{fmt}[ HH:mm:ss]"
    for fmt in ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy")
)

# First and last month of the recessions shaded in the charts.
CHART_RECESSIONS = (
    (date(2001, 3, 1), date(2002, 1, 1)),
    (date(2008, 10, 1), date(2009, 6, 1)),
    (date(2020, 3, 1), date(2020, 4, 1)),
)

# Price cube: the headline product, and the substring that identifies an index base such as "2012=100".
HEADLINE_PRODUCT = "All-items"
INDEX_BASE_MARKER = "=100"

# Labour cube: the target measure, the seasonal adjustment label and its candidate columns, in priority order.
UNEMPLOYMENT_RATE = "Unemployment rate"
SEASONALLY_ADJUSTED = "Seasonally adjusted"
SEASONAL_COLUMNS = ("seasonal_adjustment", "statistic", "data_type")

# Labour cube: the label rules that identify the headline series in each dimension.
LABOUR_LABELS = {
    "sex": LabelRule(
        preferred=("Both sexes",), whole_words=("Both sexes",), phrases=("Total",)
    ),
    "age_group": LabelRule(preferred=("15 years and over",), phrases=("15 years",)),
    "statistic": LabelRule(
        preferred=("Estimate", "Value"), whole_words=("Estimate",), phrases=("Value",)
    ),
    "data_type": LabelRule(
        preferred=("Unemployment rate",), phrases=("Unemployment rate",)
    ),
    "uom": LabelRule(phrases=("Percent", "%")),
}

# Output cube: the phrases that identify the economy-wide total and real, seasonally adjusted output.
ALL_INDUSTRIES = "All industries"
REAL_OUTPUT_PHRASES = {
    "seasonal_adjustment": "Seasonally adjusted",
    "prices": "Chained",
    "estimates": "Gross domestic product at basic prices",
}

# SDMX codes of the monthly, normalised consumer confidence index.
CONFIDENCE_CODES = {
    "freq": "M",
    "measure": "LOCOSP",
    "unit_measure": "IX",
    "activity": "_Z",
    "adjustment": "NOR",
    "transformation": "IX",
    "time_horiz": "_Z",
    "methodology": "H",
}

# Column name aliases used by publishers, in priority order.
SEX_ALIASES = ("Sex", "Gender")
SDMX_TIME_ALIASES = ("TIME_PERIOD", "TIME", "Time period")
SDMX_VALUE_ALIASES = ("OBS_VALUE", "Value", "Observation value")
POLICY_RATE_ALIASES = ("STATIC_ATABLE_V39079", "V39079")
