"""Entry points: one function per query, each taking (spark, raw_dir) and returning a DataFrame.

`raw_dir` holds the raw tables as `<name>.parquet`. The first job that
needs the model of a raw delivery runs the batch load (`initial_load`) into
a table store under the session's shared checkpoint folder; every later
job reads the stored tables, so a delivery is validated once however many
reports run over it. The functions of `hearthgrid.plans` take DataFrames
and also work on the lazy model of `hearthgrid.plans.load.load_from_dir`.

Parametrised reports take their usual defaults here: the busiest
manufacturer, state or postal code of the data, the search text 'pro',
and radii of 50 miles (one centre), 25 miles (all centres) and 10 miles
(postal areas).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.plans import corrections as cr
from hearthgrid.plans import export
from hearthgrid.plans import growth
from hearthgrid.plans import heating_cooling as hc
from hearthgrid.plans import households as hh
from hearthgrid.plans import intake
from hearthgrid.plans import load as ld
from hearthgrid.plans import manufacturers as mf
from hearthgrid.plans import neighbourhood as nb
from hearthgrid.plans import off_grid as og
from hearthgrid.plans import quality as dq
from hearthgrid.plans import radius as rd
from hearthgrid.plans import reload as rl
from hearthgrid.plans import water_heaters as wh
from hearthgrid.sources import raw as raw_src
from hearthgrid.sources.literal import literal_rows
from hearthgrid.sources.store import REMOVED, TableStore, shared_dir

SEARCH_TEXT = "pro"
RADIUS_ONE = 50
RADIUS_ALL = 25
RADIUS_AREAS = 10
NEAREST = 5
LATEST_FORMS = 100


def store_root(spark: SparkSession, raw_dir: str) -> str:
    """Table store of one raw delivery, under the session's shared checkpoint folder.

    The folder name is a digest of the raw folder and of the path, size and
    modification time of every file of its five bulk tables, so a new delivery
    and one that was replaced in place get their own load.
    """
    return f"{shared_dir(spark)}/hearthgrid/load-{_state(spark, raw_dir, raw_src.BULK_TABLES)}"


def _state(spark: SparkSession, raw_dir: str, tables: Iterable[str]) -> str:
    """A digest of the raw folder's name and of the path, size and modification time of the tables' files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([raw_src.table_path(raw_dir, name) for name in tables]))
    state = F.xxhash64("path", "length", "modificationTime")  # contents are not read
    found = files.agg(F.count(F.lit(1)), F.bit_xor(state), F.sum(state.cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{raw_dir.rstrip('/')} {[str(x) for x in found]}".encode()).hexdigest()[:16]


_LOADED: dict[tuple[str, str], ld.Load] = {}


def _model(spark: SparkSession, raw_dir: str) -> ld.Load:
    """The loaded model of a raw folder: written once by `initial_load`, then read from the store.

    A completed load never changes, so its tables are remembered per
    application and store folder. The session must name a shared checkpoint
    folder; `load.load_from_dir` gives the lazy model without one.
    """
    root = store_root(spark, raw_dir)
    key = (spark.sparkContext.applicationId, root)
    if key not in _LOADED:
        ld.initial_load(spark, raw_dir, root)
        _LOADED[key] = ld.stored_load(spark, root)
    return _LOADED[key]


def load_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The eleven stored model tables of a raw delivery (loaded first when needed)."""
    return dict(_model(spark, raw_dir).tables)


# ---------------------------------------------------------------- load

def load_postal_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["postal"]


def load_manufacturers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["manufacturer"]


def load_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["households"]


def load_public_utilities(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["public_utilities"]


def load_appliances(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["appliance"]


def load_air_handlers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["air_handler"]


def load_air_conditioners(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["air_conditioner"]


def load_heaters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["heater"]


def load_heat_pumps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["heat_pump"]


def load_water_heaters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["water_heater"]


def load_power_generation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["power_generation"]


def load_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir).quarantine


def initial_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole load into the session's shared store, once; (table_name, rows)."""
    return ld.initial_load(spark, raw_dir, store_root(spark, raw_dir))


# ---------------------------------------------------------------- manufacturers

def top_manufacturers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mf.top_manufacturers(_model(spark, raw_dir)["appliance"])


def top_manufacturers_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mf.top_manufacturers_approx(_model(spark, raw_dir)["appliance"])


def manufacturer_appliance_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _model(spark, raw_dir).tables
    maker = mf.busiest_manufacturer(t["appliance"])
    return mf.manufacturer_appliance_counts(t["appliance"], t["air_conditioner"], t["heater"], t["heat_pump"],
                                            maker or "")


def manufacturer_appliance_counts_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _model(spark, raw_dir)
    return mf.manufacturer_appliance_document(t["appliance"], t["air_conditioner"], t["heater"], t["heat_pump"],
                                              mf.busiest_manufacturer(t["appliance"]))


def manufacturer_appliance_counts_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _model(spark, raw_dir).tables
    return mf.manufacturer_appliance_counts_all(t["appliance"], t["air_conditioner"], t["heater"], t["heat_pump"])


def manufacturer_model_search(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mf.manufacturer_model_search(_model(spark, raw_dir)["appliance"], SEARCH_TEXT)


# ---------------------------------------------------------------- heating and cooling

def _hc_args(spark, raw_dir):
    t = _model(spark, raw_dir).tables
    return t, (t["appliance"], t["air_handler"], t["households"])


def heater_details(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, common = _hc_args(spark, raw_dir)
    return hc.heater_details(t["heater"], *common)


def air_conditioner_details(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, common = _hc_args(spark, raw_dir)
    return hc.air_conditioner_details(t["air_conditioner"], *common)


def heat_pump_details(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, common = _hc_args(spark, raw_dir)
    return hc.heat_pump_details(t["heat_pump"], *common)


def heating_cooling_details(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hc.heating_cooling_details(_model(spark, raw_dir).tables)


def heating_cooling_report_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hc.heating_cooling_report_json(_model(spark, raw_dir).tables)


# ---------------------------------------------------------------- water heaters

def water_heater_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _model(spark, raw_dir).tables
    return wh.water_heater_by_state(t["households"], t["postal"], t["water_heater"], t["appliance"])


def water_heater_drill_down(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _model(spark, raw_dir).tables
    state = wh.busiest_state(t["households"], t["postal"])
    return wh.water_heater_drill_down(t["households"], t["postal"], t["water_heater"], t["appliance"], state or "")


def water_heater_drill_down_all_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _model(spark, raw_dir).tables
    return wh.water_heater_drill_down_all_states(t["households"], t["postal"], t["water_heater"], t["appliance"])


# ---------------------------------------------------------------- off-grid

def _hup(spark, raw_dir):
    t = _model(spark, raw_dir).tables
    return t, t["households"], t["public_utilities"]


def off_grid_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.off_grid_households(h, u, t["postal"])


def on_grid_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.on_grid_households(h, u)


def off_grid_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.off_grid_by_state(h, u, t["postal"])


def off_grid_top_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.off_grid_top_state(h, u, t["postal"])


def off_grid_avg_battery(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.off_grid_avg_battery(h, u, t["power_generation"])


def off_grid_generation_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.off_grid_generation_mix(h, u, t["power_generation"])


def off_grid_household_type_pct(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.off_grid_household_type_pct(h, u, t["power_generation"])


def off_grid_tank_compare(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.off_grid_tank_compare(h, u, t["water_heater"])


def off_grid_appliance_btu(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, h, u = _hup(spark, raw_dir)
    return og.off_grid_appliance_btu(h, u, t["power_generation"], t["appliance"], t["air_conditioner"],
                                     t["heat_pump"], t["heater"], t["water_heater"])


def off_grid_dashboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return og.off_grid_dashboard(_model(spark, raw_dir).tables)


# ---------------------------------------------------------------- households

def lookup_postal(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _model(spark, raw_dir).tables
    return hh.lookup_postal(t["postal"], rd.busiest_postal_code(t["households"]) or "")


def household_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hh.household_inventory(_model(spark, raw_dir).tables)


def household_completion_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hh.household_completion_status(_model(spark, raw_dir).tables)


def enum_domains(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hh.enum_domains(_model(spark, raw_dir).tables)


def households_by_state_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    households = raw_src.read_table(spark, raw_dir, "household_records")
    return hh.households_by_state_approx(households, _model(spark, raw_dir)["postal"])


# ---------------------------------------------------------------- radius

def _radius_args(spark, raw_dir):
    t = _model(spark, raw_dir).tables
    return t, rd.busiest_postal_code(t["households"]) or ""


def radius_neighbours(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, z = _radius_args(spark, raw_dir)
    return rd.radius_neighbours(t["postal"], z, RADIUS_ONE)


def radius_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, z = _radius_args(spark, raw_dir)
    return rd.radius_households(rd.radius_neighbours(t["postal"], z, RADIUS_ONE), t["households"])


def radius_household_type_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, z = _radius_args(spark, raw_dir)
    return rd.radius_household_type_counts(t, z, RADIUS_ONE)


def radius_utilities(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, z = _radius_args(spark, raw_dir)
    return rd.radius_utilities(t, z, RADIUS_ONE)


def radius_common_generation(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, z = _radius_args(spark, raw_dir)
    return rd.radius_common_generation(t, z, RADIUS_ONE)


def radius_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, z = _radius_args(spark, raw_dir)
    return rd.radius_report(t, z, RADIUS_ONE)


def radius_report_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, z = _radius_args(spark, raw_dir)
    return rd.radius_report_json(rd.radius_report(t, z, RADIUS_ONE))


def radius_neighbours_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rd.radius_neighbours_all(_model(spark, raw_dir)["postal"], RADIUS_ALL)


def radius_report_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rd.radius_report_batch(_model(spark, raw_dir).tables, RADIUS_ALL)


def postal_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rd.postal_components(_model(spark, raw_dir)["postal"], RADIUS_AREAS)


def nearest_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _model(spark, raw_dir).tables
    return nb.nearest_households(t["postal"], t["households"], NEAREST)


def compare_with_neighbours(spark: SparkSession, raw_dir: str) -> DataFrame:
    return nb.compare_with_neighbours(_model(spark, raw_dir).tables, RADIUS_ALL)


# ---------------------------------------------------------------- quality

def dq_pk_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_pk_violations(raw_src.read_bulk(spark, raw_dir))


def dq_fk_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_fk_violations(raw_src.read_bulk(spark, raw_dir))


def dq_enum_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_enum_violations(raw_src.read_bulk(spark, raw_dir))


def dq_null_length_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_null_length_summary(raw_src.read_bulk(spark, raw_dir))


def dq_fk_repairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_fk_repairs(raw_src.read_bulk(spark, raw_dir))


# ---------------------------------------------------------------- intake

FORMS = ("household", "appliance", "generator")


def _forms(spark, raw_dir, *kinds):
    return [raw_src.read_table(spark, raw_dir, f"{kind}_forms") for kind in kinds]


def _version(spark, raw_dir, root: str, kinds: tuple[str, ...], done: str, apply: Callable) -> TableStore:
    """The version of the stored tables at `root` with some forms applied; it is named by the forms and made when first needed.

    `done` is a table that the version has once `apply` is through. A stopped run is finished by the next one.
    """
    store = TableStore(spark, f"{root}/{'-'.join(kinds)}-{_state(spark, raw_dir, [f'{kind}_forms' for kind in kinds])}")
    if not store.has("households"):
        TableStore(spark, root).branch(store.root)
    if not TableStore(spark, store.root).has(done):
        apply(spark, store.root, *_forms(spark, raw_dir, *kinds))
    return TableStore(spark, store.root)


def _registered(spark, raw_dir) -> TableStore:
    """The loaded tables with all submitted households, appliances and generators registered."""
    _model(spark, raw_dir)
    return _version(spark, raw_dir, store_root(spark, raw_dir), FORMS, intake.DECISIONS, intake.commit_submissions)


def _processed(spark, raw_dir) -> TableStore:
    """The loaded tables with all forms applied, removals last."""
    return _version(spark, raw_dir, _registered(spark, raw_dir).root, ("removal",), REMOVED, intake.commit_removals)


def register_submissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Registers all submitted forms in a version of the stored model and returns the decision on each."""
    return _registered(spark, raw_dir).read(intake.DECISIONS)


def intake_validate_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _registered(spark, raw_dir).read(intake.SUBMITTED["household"]).select("seq", "email", "status")


def intake_accepted_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    return intake.accepted_households(_registered(spark, raw_dir).read(intake.SUBMITTED["household"]))


def intake_utilities(spark: SparkSession, raw_dir: str) -> DataFrame:
    return intake.accepted_utilities(_registered(spark, raw_dir).read(intake.SUBMITTED["household"]))


def intake_appliances(spark: SparkSession, raw_dir: str) -> DataFrame:
    return intake.appliance_rows(_registered(spark, raw_dir).read(intake.SUBMITTED["appliance"]))


def intake_appliance_subtypes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return intake.appliance_subtype_rows(_registered(spark, raw_dir).read(intake.SUBMITTED["appliance"]))


def intake_generators(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _registered(spark, raw_dir).read(intake.SUBMITTED["generator"])


def apply_removals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deletes the requested items from a version of the loaded tables and returns them."""
    _model(spark, raw_dir)
    return _version(spark, raw_dir, store_root(spark, raw_dir), ("removal",), REMOVED, intake.commit_removals).read(REMOVED)


def process_submissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Applies all forms to a version of the loaded tables; per table its rows before and after, added and removed."""
    store = _processed(spark, raw_dir)
    now, changes = store.commits(), {name: store.changes(name) for name in ld.MODEL_TABLES}
    return literal_rows(spark, intake.CHANGES_SCHEMA, [(name, now[name] - added + removed, added, removed, now[name])
                                                       for name, (added, removed) in changes.items()])


def registry_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Day by day what the forms add to and remove from the loaded tables, with totals."""
    decisions, loaded = _processed(spark, raw_dir).read(intake.DECISIONS), TableStore(spark, store_root(spark, raw_dir)).commits()
    tables = {"households": "households", "appliances": "appliance", "generators": "power_generation"}
    kinds = (*FORMS, "removal")
    return growth.registry_growth(dict(zip(kinds, _forms(spark, raw_dir, *kinds), strict=True)), decisions,
                                  {what: loaded[name] for what, name in tables.items()})


def open_registrations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Submitted households that can't finish their registration once all forms are applied."""
    store = _processed(spark, raw_dir)
    homes = store.read(intake.SUBMITTED["household"]).where(F.col("status") == intake.ACCEPTED)
    return hh.open_registrations(ld.stored_model(spark, store.root), homes)


def household_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The pages of the households behind the latest appliance forms, once all forms are applied."""
    latest = _forms(spark, raw_dir, "appliance")[0].select("seq", "email").distinct().orderBy(F.desc("seq")).limit(LATEST_FORMS)
    return hh.household_pages(ld.stored_model(spark, _processed(spark, raw_dir).root), latest)


# ---------------------------------------------------------------- refresh

def reload_delivery(spark: SparkSession, raw_dir: str, store_root: str) -> DataFrame:
    """Brings the registry at `store_root` in line with the delivery in `raw_dir`; files that changed under the same names make a new one."""
    return rl.reload_delivery(spark, raw_src.read_bulk(spark, raw_dir), _state(spark, raw_dir, raw_src.BULK_TABLES), store_root)


def reprocess_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Corrects rejected rows where the right value is clear and loads the tables again, beside the load as delivered."""
    _model(spark, raw_dir)
    root = store_root(spark, raw_dir)
    return cr.reprocess_quarantine(spark, raw_src.read_bulk(spark, raw_dir), root, f"{root}/corrected")


def export_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Writes the list reports as text into a new folder beside the stored tables; returns their rows' places."""
    return export.export_reports(_model(spark, raw_dir).tables, f"{store_root(spark, raw_dir)}/text-{uuid.uuid4().hex[:12]}", SEARCH_TEXT)


def report_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load once into the shared store (skipped when loaded), then write every menu report as a table."""
    from hearthgrid.plans import refresh

    root = store_root(spark, raw_dir)
    ld.initial_load(spark, raw_dir, root)
    return refresh.report_refresh(spark, ld.stored_model(spark, root), f"{root}/reports-{uuid.uuid4().hex[:12]}")


def update_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The report figures that changed when all forms were applied to the loaded tables."""
    from hearthgrid.plans import refresh

    return refresh.update_reports(spark, store_root(spark, raw_dir), _processed(spark, raw_dir).root)


# ---------------------------------------------------------------- listings

def list_appliances(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hh.list_appliances(_model(spark, raw_dir).tables)


def list_power_generation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hh.list_power_generation(_model(spark, raw_dir).tables)


def list_manufacturers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir)["manufacturer"]


def distinct_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hh.distinct_states(_model(spark, raw_dir)["postal"])
