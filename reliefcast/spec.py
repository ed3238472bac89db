"""Column roles and planning constants of the monthly relief-kit forecast.

Every operator reads its column names and constants from a :class:`PanelSpec`,
so the same code runs over any ``(entity, group, month)`` panel. The default
spec describes the flood-relief circle panel: an *entity* is a revenue circle
(``object_id``), a *group* is a ``district`` and a *period* is a month.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The 16 scenario drivers that the stress scenario replaces with seasonal P90s.
SCENARIO_DRIVERS = (
    "max_rain", "mean_rain", "sum_rain", "inundation_pct", "inundation_intensity_mean",
    "inundation_intensity_sum", "riverlevel_mean", "riverlevel_min", "riverlevel_max",
    "mean_ndvi", "mean_ndbi", "water", "flooded_vegetation", "crops", "built_area",
    "bare_ground",
)

# The 15 per-circle features that carry over unchanged into the scenario row.
CIRCLE_FEATURES = (
    "rc_area", "sum_population", "road_length", "rail_length", "health_centres_count",
    "schools_count", "distance_from_river", "drainage_density", "elevation_mean",
    "slope_mean", "net_sown_area_in_hac", "avg_electricity", "avg_tele",
    "rc_piped_hhds_pct", "rc_nosanitation_hhds_pct",
)

# Damage outcomes that a scenario row resets to zero (the target source is
# handled separately). Source files also spell some of them with spaces.
DAMAGE_OUTCOMES = (
    "Total_Animal_Washed_Away", "Total_Animal_Affected", "Crop_Area", "Male_Camp",
    "Female_Camp", "Children_Camp", "Total_House_Fully_Damaged", "Human_Live_Lost",
    "Human_Live_Lost_Children", "Human_Live_Lost_Female", "Human_Live_Lost_Male",
    "Embankments_affected", "Roads", "Bridge", "Embankment_breached", "Relief_Camps",
    "Relief_Centers", "Relief_Inmates", "Relief_Camp_inmates",
)

# The 51 numeric model inputs, in the order the feature vector uses them.
NUMERIC_FEATURES = (
    "rc_area", "month", "year", "time_index", "is_monsoon",
    "max_rain", "mean_rain", "sum_rain",
    "rain_lag_1", "rain_lag_2", "rain_lag_3", "rain_rolling_3", "rain_rolling_6",
    "affected_lag_1", "affected_lag_2", "affected_lag_3", "affected_rolling_3", "affected_rolling_6",
    "kits_lag_1", "kits_lag_2", "kits_lag_3", "kits_rolling_3", "kits_rolling_6",
    "inundation_pct", "inundation_intensity_mean", "inundation_intensity_sum",
    "riverlevel_mean", "riverlevel_min", "riverlevel_max",
    "sum_population", "population_density", "road_length", "rail_length",
    "health_centres_count", "schools_count", "distance_from_river", "drainage_density",
    "elevation_mean", "slope_mean", "mean_ndvi", "mean_ndbi", "water",
    "flooded_vegetation", "crops", "built_area", "bare_ground", "net_sown_area_in_hac",
    "avg_electricity", "avg_tele", "rc_piped_hhds_pct", "rc_nosanitation_hhds_pct",
)

# The categorical model inputs, one-hot encoded after the numeric block.
CATEGORICAL_FEATURES = ("district", "object_id")

# Fixed texts of the outputs.
SCENARIO_LABEL_PREFIX = "Historical P90 same-month stress scenario for "
LIVE_LABEL_PREFIX = "Live weather forecast over the "
TARGET_DEFINITION = "kits_required = ceil(Population_affected_Total / 5)"
ACTION_SHORTAGE = "Pre-position additional kits before the forecast month"
ACTION_SUFFICIENT = "Monitor; current stock sufficient"
FORECAST_NOTE = (
    "Next-month forecast input uses a historical P90 same-month stress scenario; "
    "replace with live IMD/BHUVAN/CWC forecasts for deployment."
)
# Playbook decisions: High with shortage, High without, Medium, Low.
PLAYBOOK_HIGH_SHORTAGE = "Move kits before the forecast month"
PLAYBOOK_HIGH_COVERED = "Keep monitoring and confirm local warehouse stock"
PLAYBOOK_MEDIUM = "Prepare suppliers and local volunteers"
PLAYBOOK_LOW = "No action unless local field reports contradict the model"
SCENARIO_NOT_RECORDED = "Forecast scenario not recorded"


@dataclass(frozen=True)
class PanelSpec:
    """Column roles and constants of one panel.

    The defaults are those of the flood-relief circle panel. Text columns are
    kept as strings; every other raw column is coerced to a double.
    """

    entity: str = "object_id"
    group: str = "district"
    period: str = "timeperiod"
    date: str = "date"
    text_columns: tuple[str, ...] = ("object_id", "district", "timeperiod", "dtname")
    target_source: str = "Population_affected_Total"
    affected: str = "affected_population"
    target: str = "kits_required"
    area: str = "rc_area"
    population: str = "sum_population"
    people_per_kit: int = 5
    lags: tuple[int, ...] = (1, 2, 3)
    windows: tuple[int, ...] = (3, 6)
    # (source column, feature prefix) pairs for lag and rolling features.
    window_sources: tuple[tuple[str, str], ...] = (
        ("mean_rain", "rain"), ("affected_population", "affected"), ("kits_required", "kits"),
    )
    season_months: tuple[int, ...] = (6, 7, 8, 9)
    drivers: tuple[str, ...] = SCENARIO_DRIVERS
    circle_features: tuple[str, ...] = CIRCLE_FEATURES
    damage_outcomes: tuple[str, ...] = DAMAGE_OUTCOMES
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES
    categorical_features: tuple[str, ...] = CATEGORICAL_FEATURES
    scenario_quantile: float = 0.9
    risk_quantiles: tuple[float, float] = (0.4, 0.75)
    stock_ratio: float = 0.35
    stock_floor: int = 250
    default_mae: float = 250.0
    default_latitude: float = 26.2
    default_longitude: float = 92.6
    test_start: str = "2025-01-01"
    train_share: float = 0.8
    seed: int = 42
    forest: dict = field(default_factory=lambda: {
        "numTrees": 160, "maxDepth": 16, "minInstancesPerNode": 2,
        "featureSubsetStrategy": "all", "maxBins": 32,
    })

    def leak_free(self) -> PanelSpec:
        """The same panel with rolling model inputs that leave out the current row."""
        rolling = {f"{p}_rolling_{n}": f"{p}_prior_{n}" for _, p in self.window_sources for n in self.windows}
        return replace(self, numeric_features=tuple(rolling.get(c, c) for c in self.numeric_features))

    @property
    def label_columns(self) -> tuple[str, ...]:
        return (self.target_source, self.affected, self.target)


DEFAULT_SPEC = PanelSpec()
