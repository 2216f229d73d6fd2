"""Physical constants, stellar-type codes and analysis thresholds.

Values that must agree with the simulation code's own conventions are
stated here once, in natural order, so that every operator shares them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Astronomical units per parsec (IAU 2012 au, 2015 pc definition).
AU_PER_PC = 206264.80624709636
# Astronomical units per solar radius (IAU 2015 nominal solar radius).
AU_PER_RSUN = 0.004650467260962157
# 5 c^5 / (64 G^3) in au, solar masses and Myr; the prefactor of the
# gravitational-wave decay timescale (the Peters 1964 form, kept at 5/64).
GW_TAU_PREFACTOR = 1.2845657076083767e12
# Gravitational constant in pc (km/s)^2 / Msun, rounded as the analysis does.
G_PC_KMS2_MSUN = 4.302e-3
# Cap on inspiral times, in Myr (about the age of the universe).
GW_TAU_CAP_MYR = 13800.0

# Stellar type codes (KW) and their short labels, from -1 to 15.
STELLAR_TYPES = {
    -1: "PMS",
    0: "LMS",
    1: "MS",
    2: "HG",
    3: "GB",
    4: "CHeB",
    5: "EAGB",
    6: "TPAGB",
    7: "HeMS",
    8: "HeHG",
    9: "HeGB",
    10: "HeWD",
    11: "COWD",
    12: "ONeWD",
    13: "NS",
    14: "BH",
    15: "MLR",
}
# Compact-object codes: white dwarfs, neutron stars and black holes.
COMPACT_KW = (10, 11, 12, 13, 14)
KW_NS = 13
KW_BH = 14
KW_MS = 1

# Enclosed-mass fractions of the Lagrangian profile, innermost first.
LAGR_FRACTIONS = (
    0.001, 0.003, 0.005, 0.01, 0.03, 0.05,
    0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9,
    0.95, 0.99, 1.0,
)
CORE_SHELL = "<RC"

# Per-shell statistics of a Lagrangian profile, in the log's column order.
PROFILE_METRICS = (
    "avmass", "nshell", "vx", "vy", "vz", "v", "vr", "vt",
    "sigma2", "sigma_r2", "sigma_t2", "vrot",
)


def shell_label(fraction: float) -> str:
    """'0.1%', '0.3%', '0.5%' below one percent, otherwise '1%', '50%', '100%'."""
    pct = fraction * 100.0
    if pct < 1.0 - 1e-12:
        return f"{pct:.1f}%"
    return f"{pct:.0f}%"


SHELL_LABELS = tuple(shell_label(f) for f in LAGR_FRACTIONS)


@dataclass(frozen=True)
class Thresholds:
    """Analysis thresholds; defaults follow the pipeline configuration."""

    # Snapshot catalog.
    wait_hours: float = 24.0
    sample_every: float | None = 1.0
    exclude_bad: bool = True
    grid_tolerance: float = 1e-9
    # Binary hardness: binding energy over this value (N-body units).
    eclose: float = 1.0
    # Notable stars.
    imbh_mass: tuple[float, float] = (100.0, 1e5)
    pisn_gap_mass: tuple[float, float] = (64.0, 161.0)
    extreme_mass_ratio: float = 0.1
    high_ecc: float = 0.1
    fast_halo_radius_pc: float = 20.0
    fast_halo_speed_kms: float = 50.0
    # Bulk-velocity warning.
    bulk_velocity_kms: float = 1.0
    # B-type main-sequence stars.
    b_type_teff: tuple[float, float] = (10500.0, 31500.0)
    b_type_mass: tuple[float, float] = (2.75, 17.7)
    # Remnant display values.
    lum_floor: float = 1.08e-5
    remnant_lum_factor: float = 1.2
    teff_display: tuple[float, float] = (1000.0, 1.05e6)
    # Triples: search radius in semi-major axes.
    triple_search_factor: float = 1000.0
    # Histories.
    orbit_extent_cap_au: float = 5000.0
    history_tau_null_myr: float = 13799.0
    max_missing_files: int = 5
    # Histogram bins per axis.
    hist_bins: int = 100
    profile_shells: tuple[str, ...] = field(
        default=("<RC", "10%", "30%", "50%", "70%", "90%", "95%")
    )


DEFAULTS = Thresholds()

# Plot limits per quantity, used to audit value ranges (lower, upper).
STAR_LIMITS = {
    "r_pc": (0.001, 1e4),
    "mass": (0.06, 1050.0),
    "teff_display": (1000.0, 1.05e6),
    "lum_display": (9e-6, 1e8),
    "star_radius": (0.0004, 2000.0),
    "x_pc": (-2000.0, 2000.0),
    "v1": (-200.0, 200.0),
}
BINARY_LIMITS = {
    "a_au": (0.001, 1e5),
    "mass_ratio": (0.0005, 1.01),
    "ecc": (0.0001, 1.2),
    "ebind_nb": (2e-7, 500.0),
    "tau_gw_myr": (9.0, 14000.0),
    "radius_sum_au": (1e-7, 1.0),
    "peri_au": (1e-4, 1e5),
}

# Density-diagram presets: name -> (x column, y column, log x, log y).
STAR_HIST_PRESETS = {
    "r_mass": ("r_pc", "mass", True, True),
    "x_vx": ("x_pc", "v1", False, False),
    "teff_lum": ("teff_display", "lum_display", True, True),
}
BINARY_HIST_PRESETS = {
    "mass_q": ("primary_mass", "mass_ratio", True, True),
    "mass_a": ("primary_mass", "a_au", True, True),
    "a_ebind": ("a_au", "ebind_nb", True, True),
    "a_e": ("a_au", "ecc", True, False),
    "r_mass": ("r_pc", "total_mass", True, True),
    "r_a": ("r_pc", "a_au", True, True),
    "x_vx": ("x_pc", "cm_v1", False, False),
    "radii_peri": ("radius_sum_au", "peri_au", True, True),
}
# Compact-binary scatter presets: name -> (x column, y column).
COMPACT_SCATTER_PRESETS = {
    "mass_q": ("primary_mass", "mass_ratio"),
    "mass_a": ("primary_mass", "a_au"),
    "a_e": ("a_au", "ecc"),
    "a_tau": ("a_au", "tau_gw_myr"),
}
