"""Schemas for the three text feeds. Fields are mapped by position and are all nullable strings."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Feed:
    """A feed's name and its columns in file order."""

    name: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The staging schema. All columns are strings, so a load cannot fail on type conversion."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    @property
    def staging_table(self) -> str:
        return f"import_{self.name}"


def _make_feed(name: str, columns: str) -> Feed:
    return Feed(name, tuple(columns.split()))


# Mission plan feed: one planned activity per row.
PLAN = _make_feed(
    "master_plan",
    """
    start_time_utc duration date team spass_type target request_name library_definition title
    description
    """,
)

# Mass spectrometer feed: one reading per row.
TELEMETRY = _make_feed(
    "inms",
    """
    sclk uttime target time_ca targ_pos_x targ_pos_y targ_pos_z source data_reliability
    table_set_id coadd_cnt osp_fil_1_status oss_fil_2_status csp_fil_3_status css_fil_4_status
    seq_table cyc_num cyc_table scan_num trap_table sw_table mass_table focus_table da_table
    velocity_comp ipnum mass_per_charge os_lens2 os_lens1 os_lens4 os_lens3 qp_lens2 qp_lens1
    qp_lens4 qp_lens3 qp_bias ion_defl2 ion_defl1 ion_defl4 ion_defl3 top_plate p_energy alt_t
    view_dir_t_x view_dir_t_y view_dir_t_z sc_pos_t_x sc_pos_t_y sc_pos_t_z sc_vel_t_x sc_vel_t_y
    sc_vel_t_z sc_vel_t_scx sc_vel_t_scy sc_vel_t_scz lst_t sza_t ss_long_t distance_s
    view_dir_s_x view_dir_s_y view_dir_s_z sc_pos_s_x sc_pos_s_y sc_pos_s_z sc_vel_s_x sc_vel_s_y
    sc_vel_s_z lst_s sza_s ss_long_s sc_att_angle_ra sc_att_angle_dec sc_att_angle_tw c1counts
    c2counts
    """,
)

# Dust analyzer feed: one impact per row.
DUST = _make_feed(
    "cda",
    """
    event_id impact_event_time impact_event_julian_date qp_amplitude qi_amplitude qt_amplitude
    qc_amplitude spacecraft_sun_distance spacecraft_saturn_distance spacecraft_x_velocity
    spacecraft_y_velocity spacecraft_z_velocity counter_number particle_mass particle_charge
    """,
)

FEEDS = (PLAN, TELEMETRY, DUST)
