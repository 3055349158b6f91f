"""Map postcodes to representatives via communes and electoral districts, and list the areas that get a pack."""

from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    length,
    lit,
    row_number,
    try_divide,
    when,
)

from readingpacks.functions.codes import (
    PACK_DEPARTMENTS,
    POSTCODE_LENGTH,
    resolve_city_commune,
    postal_commune,
    to_register_department,
    zero_pad,
)
from readingpacks.functions.names import (
    EMAIL_DOMAIN,
    build_email_address,
    is_person_key,
    split_pack_key,
    build_pack_key,
    classify_target,
)
from readingpacks.functions.text import add_list_breaks, or_empty
from readingpacks.scale.components import connected_components
from readingpacks.scale.joins import MeasuredFrame, checkpoint_and_measure
from readingpacks.scale.ranking import first_per_group
from readingpacks.sources.schemas import RECIPIENT_FIELDS

DISTRICT_KEYS = ["dept", "district"]


def pad_codes(district_communes: DataFrame) -> DataFrame:
    """Zero-pad the district register's codes to their standard width. This is idempotent."""
    dept = zero_pad(col("dept"), 2)
    commune = concat(dept, zero_pad(col("commune"), 3))
    return district_communes.withColumns(
        {"dept": dept, "commune": commune, "district": zero_pad(col("district"), 2)}
    )


def map_boroughs_to_cities(postal_communes: DataFrame) -> DataFrame:
    """Replace borough codes with their city's code, since the district register has no borough codes."""
    return postal_communes.withColumn(
        "commune", resolve_city_commune(col("commune"), col("postcode"))
    )


def _with_pack_key(recipients: DataFrame) -> DataFrame:
    return recipients.select(
        build_pack_key(col("last_name"), col("first_name")).alias("target_id"),
        *RECIPIENT_FIELDS
    )


def _email(domain: str) -> Column:
    return build_email_address(col("first_name"), col("last_name"), domain).alias(
        "email"
    )


class Registers:
    """Reference tables of representatives, district communes and postal communes, with normalised codes.

    Their size depends on the country, not on the number of contributions. Jobs join contributions to the
    deduplicated ``*_links``, never to the crosswalk, where each link in a large city has dozens of duplicates.
    """

    def __init__(
        self,
        recipients: DataFrame,
        district_communes: DataFrame,
        postal_communes: DataFrame,
    ) -> None:
        self.recipients = _with_pack_key(recipients)
        self.district_communes = pad_codes(district_communes)
        self.postal_communes = map_boroughs_to_cities(postal_communes)
        self._links: dict[tuple[str, ...], MeasuredFrame] = {}
        self._seat_links: MeasuredFrame | None = None
        self._computing = Lock()

    def crosswalk(self, email_domain: str = EMAIL_DOMAIN) -> DataFrame:
        """Return one row per (representative, commune, postcode) join path, including duplicates."""
        joined = self.recipients.join(self._communes(), DISTRICT_KEYS).join(
            self._postcodes(), "postal_commune"
        )
        return joined.select(
            "target_id", *RECIPIENT_FIELDS, "commune", "postcode", _email(email_domain)
        )

    def paths(self) -> DataFrame:
        """Return crosswalk rows that have a postcode, counting duplicates in both commune registers as ``n_paths``."""
        communes = (
            self._communes()
            .groupBy(*DISTRICT_KEYS, "postal_commune")
            .agg(count("*").alias("n_cantons"))
        )
        postcodes = (
            self._postcodes()
            .dropna()
            .groupBy("postal_commune", "postcode")
            .agg(count("*").alias("n_points"))
        )
        joined = self.recipients.join(communes, DISTRICT_KEYS).join(
            postcodes, "postal_commune"
        )
        return joined.withColumn("n_paths", col("n_cantons") * col("n_points"))

    def seat_links(self) -> MeasuredFrame:
        """Return ``n_paths`` per ``target_id``, district and ``postcode``, computed once and shared across threads."""
        with self._computing:
            if self._seat_links is None:
                grouped_paths = self.paths().groupBy(
                    "target_id", *DISTRICT_KEYS, "postcode"
                )
                self._seat_links = checkpoint_and_measure(
                    grouped_paths.agg(F.sum("n_paths").alias("n_paths"))
                )
            return self._seat_links

    def links(self, *keys: str) -> MeasuredFrame:
        """Return the distinct combinations of ``keys`` and ``postcode`` in the crosswalk. Results are cached."""
        if keys not in self._links:
            self._links[keys] = checkpoint_and_measure(
                self.seat_links().at_once().select(*keys, "postcode").distinct()
            )
        return self._links[keys]

    @property
    def recipient_links(self) -> DataFrame:
        """Distinct (``target_id``, ``postcode``) rows, ready to be joined to a large table."""
        return self.links("target_id").for_join()

    @property
    def district_links(self) -> DataFrame:
        """Distinct (``dept``, ``district``, ``postcode``) rows, ready to be joined to a large table."""
        return self.links(*DISTRICT_KEYS).for_join()

    def map_layer(self) -> DataFrame:
        """Return the centroid of each representative's postcode points, weighted by ``n_paths``."""
        locations = postcode_locations(self.postal_communes)
        total_weight = F.sum(col("n_paths") * col("n_located"))
        return (
            self.paths()
            .join(locations, "postcode")
            .groupBy(
                *DISTRICT_KEYS, "first_name", "last_name", col("target_id").alias("url")
            )
            .agg(
                try_divide(F.sum(col("n_paths") * col("lon_sum")), total_weight).alias(
                    "longitude"
                ),
                try_divide(F.sum(col("n_paths") * col("lat_sum")), total_weight).alias(
                    "latitude"
                ),
            )
        )

    def gaps(self) -> DataFrame:
        """Return a (``gap``, ``code``) row for each unmatched key in the joins from postcode to representative."""
        communes = self._communes()
        postcodes = self._postcodes()
        district = concat("dept", lit("-"), "district")
        unmatched = {
            "seat_without_communes": (
                self.recipients.join(communes, DISTRICT_KEYS, "left_anti"),
                district,
            ),
            "district_without_recipient": (
                communes.join(self.recipients, DISTRICT_KEYS, "left_anti"),
                district,
            ),
            "commune_without_postcode": (
                communes.join(postcodes.dropna(), "postal_commune", "left_anti"),
                col("commune"),
            ),
            "postcode_without_recipient": (
                postcodes.join(self.paths(), "postcode", "left_anti"),
                col("postcode"),
            ),
        }
        gaps = (
            df.select(lit(gap).alias("gap"), code.alias("code"))
            for gap, (df, code) in unmatched.items()
        )
        return reduce(DataFrame.union, gaps).dropna().distinct()

    def _communes(self) -> DataFrame:
        return self.district_communes.select(
            *DISTRICT_KEYS,
            "commune",
            postal_commune(col("commune")).alias("postal_commune")
        )

    def _postcodes(self) -> DataFrame:
        return self.postal_communes.select(
            col("commune").alias("postal_commune"), "postcode"
        )


def recipient_keys(recipients: DataFrame) -> DataFrame:
    """Return the distinct ``target_id`` values. Representatives with the same name count as one recipient."""
    return _with_pack_key(recipients).select("target_id").distinct()


def mailing_list(recipients: DataFrame, email_domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Return one row per recipient. ``list_no`` orders them by surname and sets their priority in shared pools."""
    deduplicated = first_per_group(
        _with_pack_key(recipients),
        ["target_id"],
        [asc_nulls_last(name) for name in RECIPIENT_FIELDS],
    )
    # An unpartitioned window is safe here: there is only one row per parliamentary seat.
    list_no = row_number().over(
        Window.orderBy(asc_nulls_last("last_name"), "target_id")
    )
    return deduplicated.select(
        "target_id", list_no.alias("list_no"), *RECIPIENT_FIELDS, _email(email_domain)
    )


def postcode_locations(postal_communes: DataFrame) -> DataFrame:
    """Return the point count and coordinate sums per postcode, ignoring points with a null coordinate."""
    has_coordinates = col("lon").isNotNull() & col("lat").isNotNull()
    return (
        postal_communes.dropna(subset=["postcode"])
        .groupBy("postcode")
        .agg(
            count_if(has_coordinates).alias("n_located"),
            F.sum(when(has_coordinates, col("lon"))).alias("lon_sum"),
            F.sum(when(has_coordinates, col("lat"))).alias("lat_sum"),
        )
    )


def areas(postal_communes: DataFrame) -> DataFrame:
    """Return the ``target_id`` and ``kind`` of every department and postcode that gets a pack."""
    departments = postal_communes.sparkSession.tvf.explode(lit(list(PACK_DEPARTMENTS)))
    postcodes = (
        postal_communes.filter(length("postcode") == POSTCODE_LENGTH)
        .select("postcode")
        .distinct()
    )
    return (
        departments.withColumn("kind", lit("department"))
        .union(postcodes.withColumn("kind", lit("postcode")))
        .toDF("target_id", "kind")
    )


def _place_names(postal_communes: DataFrame, departments: DataFrame) -> DataFrame:
    """Build a ``name`` lookup for named postcodes and departments, keyed by ``kind`` and ``code``."""
    commune_names = array_join(array_sort(collect_set("commune_name")), ", ")
    postcode_names = (
        postal_communes.dropna(subset=["commune_name"])
        .groupBy("postcode")
        .agg(commune_names, lit("postcode"))
    )
    department_names = (
        departments.dropna().groupBy("dept").agg(F.min("dept_name"), lit("department"))
    )
    return postcode_names.union(department_names).toDF("code", "name", "kind")


def label_areas(
    targets: DataFrame, postal_communes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add the ``label`` of each area: a postcode's communes, or a department's name and code."""
    named_targets = targets.withColumn(
        "code", to_register_department(col("target_id"))
    ).join(_place_names(postal_communes, departments), ["kind", "code"], "left")
    department_label = concat("name", lit(" ("), "target_id", lit(")"))
    label = when(col("kind") == "postcode", col("name")).otherwise(department_label)
    return named_targets.select(*targets.columns, label.alias("label"))


def area_covers(postal_communes: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each area with its label, cover text and ``list_no``, numbering departments first."""
    is_postcode = col("kind") == "postcode"
    rank_in_kind = row_number().over(Window.partitionBy("kind").orderBy("target_id"))
    numbered_areas = areas(postal_communes).withColumn(
        "list_no", rank_in_kind + when(is_postcode, len(PACK_DEPARTMENTS)).otherwise(0)
    )
    return label_areas(numbered_areas, postal_communes, departments).withColumn(
        "cover_text",
        when(is_postcode, add_list_breaks(col("label"))).otherwise(col("label")),
    )


def resolve_keys(
    requests: DataFrame,
    recipients: DataFrame,
    postal_communes: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Classify each distinct ``target_id`` by pack kind and flag whether it exists in the registers."""
    key = col("target_id")
    name_parts = when(is_person_key(key), split_pack_key(key))
    parsed_requests = (
        requests.select("target_id")
        .distinct()
        .withColumns(
            {
                "kind": classify_target(key),
                "last_name": get(name_parts, 0),
                "first_name": get(name_parts, 1),
                "identity": coalesce(
                    F.slice(name_parts, 1, 2), array(to_register_department(key))
                ),
            }
        )
    )
    person_keys = recipients.select(
        lit("recipient"), array(or_empty(col("last_name")), or_empty(col("first_name")))
    )
    area_keys = _place_names(postal_communes, departments).select(
        "kind", array("code").alias("identity")
    )
    known_keys = area_keys.union(person_keys.distinct()).withColumn(
        "is_known", lit(True)
    )
    return parsed_requests.join(known_keys, ["kind", "identity"], "left").select(
        "target_id",
        "kind",
        "last_name",
        "first_name",
        isnotnull("is_known").alias("is_known"),
    )


def postcode_groups(memberships: DataFrame, group_col: str) -> DataFrame:
    """Return the connected ``component`` of each ``postcode``, linking postcodes that share a ``group_col`` value."""
    pairs = memberships.select("postcode", group_col).dropna().distinct()
    # Linking each postcode to its group's minimum connects the group with only one edge per member.
    edges = pairs.select(
        "postcode", F.min("postcode").over(Window.partitionBy(group_col)).alias("hub")
    )
    return connected_components(edges).withColumnRenamed("node", "postcode")


def postal_zones(postal_communes: DataFrame) -> DataFrame:
    """Return the ``zone_id`` of each postcode. Zones are the smallest sets of postcodes that do not split a commune."""
    postcodes = postal_communes.select("postcode").dropna().distinct()
    components = postcodes.join(
        postcode_groups(map_boroughs_to_cities(postal_communes), "commune"),
        "postcode",
        "left",
    )
    zone_window = Window.partitionBy(coalesce("component", "postcode"))
    return components.select(
        "postcode",
        F.min("postcode").over(zone_window).alias("zone_id"),
        count("*").over(zone_window).alias("zone_postcodes"),
    )
