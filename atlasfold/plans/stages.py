"""The consolidation as named, lazily built stages over one set of inputs.

``Stages`` wires the operators together in the order of a nightly run.  Each
property builds its DataFrame on first use and remembers it, so a job that
needs several stages plans them once; nothing is executed until an action.
Stages can also start from DataFrames given in code (``Inputs(..., name=df)``),
which is how tests and incremental runs feed altered inputs.  The parse, the
review, the component and manifest layouts and the conformed rows are saved to
the session's checkpoint folder when first built, so later plans start from
them.
"""

from __future__ import annotations

from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.functions.text import sanitize_name
from atlasfold.operators import catalog as cat
from atlasfold.operators import conform, discovery, enrich, model, parsing, validation
from atlasfold.operators.util import materialize
from atlasfold.sources import tables as src


class Inputs:
    """The seven input tables, read on first use and checked against their schemas."""

    def __init__(self, spark: SparkSession, tables: src.TableFolder | str | None = None, check_keys: bool = False, **frames: DataFrame):
        self.spark = spark
        self.folder = None if tables is None else (tables if isinstance(tables, src.TableFolder) else src.TableFolder(tables))
        self.check_keys = check_keys
        self._frames = dict(frames)

    def _get(self, name: str, reader) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise ValueError(f"no input given for {name}")
            self._frames[name] = reader()
        return self._frames[name]

    @property
    def file_view(self) -> DataFrame:
        return self._get(
            "file_view", lambda: src.scan_file_view(self.spark, self.folder, self.check_keys)
        )

    @property
    def manifest_records(self) -> DataFrame:
        return self._get("manifest_records", lambda: src.scan_manifest_records(self.spark, self.folder))

    @property
    def released_entities(self) -> DataFrame:
        return self._get(
            "released_entities", lambda: src.scan_released_entities(self.spark, self.folder)
        )

    @property
    def projects(self) -> DataFrame:
        return self._get("projects", lambda: src.scan_projects(self.spark, self.folder))

    @property
    def centers(self) -> DataFrame:
        return self._get("centers", lambda: src.scan_centers(self.spark, self.folder))

    @property
    def data_model(self) -> DataFrame:
        return self._get("data_model", lambda: src.scan_data_model(self.spark, self.folder))

    @property
    def column_notes(self) -> DataFrame:
        return self._get("column_notes", lambda: src.scan_column_notes(self.spark, self.folder))

    def small(self, name: str, max_rows: int) -> DataFrame:
        """A dictionary-sized input, hinted for broadcast after a size check.

        Each table is read and checked the first time it is asked for, so a job
        needs only its own tables.  A table over the bound is returned without
        the hint, so joins with it fall back to a shuffle.
        """
        df = getattr(self, name)
        checked = self.__dict__.setdefault("_small_ok", {})
        if name not in checked:
            checked[name] = df.limit(max_rows + 1).count() <= max_rows
        return F.broadcast(df) if checked[name] else df

    def is_small(self, name: str, max_rows: int) -> bool:
        """Whether a dictionary-sized input passed its size check."""
        self.small(name, max_rows)
        return self._small_ok[name]

    def replace(self, **frames: DataFrame) -> "Inputs":
        """A copy with some inputs swapped for the given frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Inputs(self.spark, self.folder, self.check_keys, **merged)


class Stages:
    """All intermediate results of one consolidation run.

    For an incremental run, ``only_manifests`` (a frame of ``manifest_id``)
    limits parsing and review to those manifests, ``accepted_override`` gives
    the full accepted set the published schemas follow, and ``carried_rows``
    adds rows kept from earlier tables to the conformed rows.
    """

    def __init__(
        self,
        inputs: Inputs,
        config: ConsolidationConfig = DEFAULT_CONFIG,
        only_manifests: DataFrame | None = None,
        accepted_override: DataFrame | None = None,
        carried_rows: DataFrame | None = None,
    ):
        self.inputs = inputs
        self.config = config
        self.only_manifests = only_manifests
        self.accepted_override = accepted_override
        self.carried_rows = carried_rows
        self.only_component: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, tables: str, config: ConsolidationConfig = DEFAULT_CONFIG, check_keys: bool = False) -> "Stages":
        return cls(Inputs(spark, tables, check_keys=check_keys), config)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def under_model(self, data_model: DataFrame) -> "Stages":
        """The same run under another version of the data model; what has been chosen and parsed is shared."""
        other = Stages(self.inputs.replace(data_model=data_model), self.config, self.only_manifests)
        other.chosen, other.parsed, other.components = self.chosen, self.parsed, self.components
        return other

    def for_component(self, component: str) -> "Stages":
        """The same run for one component alone: other manifests are parsed and reviewed, but neither conformed nor joined."""
        other = Stages(self.inputs, self.config, self.only_manifests, self.accepted.where(F.col("component") == component))
        other.chosen, other.parsed, other.components, other.reviewed = self.chosen, self.parsed, self.components, self.reviewed
        other.only_component = component
        return other

    # -- discovery -----------------------------------------------------------
    @cached_property
    def active_files(self) -> DataFrame:
        return discovery.active_files(self.inputs.file_view, self.config)

    @cached_property
    def manifest_candidates(self) -> DataFrame:
        return discovery.manifest_candidates(self.active_files, self.config)

    @cached_property
    def folder_picks(self) -> DataFrame:
        return discovery.folder_picks(self.manifest_candidates)

    @cached_property
    def project_names(self) -> DataFrame:
        limit = self.config.broadcast_row_limit
        return discovery.center_names(
            self.inputs.small("projects", limit),
            self.inputs.small("centers", limit),
            self.config,
            self.names_small,
        )

    @cached_property
    def names_small(self) -> bool:
        limit = self.config.broadcast_row_limit
        return self.inputs.is_small("projects", limit) and self.inputs.is_small("centers", limit)

    @cached_property
    def chosen(self) -> DataFrame:
        return discovery.chosen_manifests(
            self.folder_picks, self.project_names, self.config, self.names_small
        )

    # -- parsing -------------------------------------------------------------
    @cached_property
    def to_parse(self) -> DataFrame:
        """The chosen manifests this run parses and reviews."""
        if self.only_manifests is None:
            return self.chosen
        return self.chosen.join(self.only_manifests.select("manifest_id"), "manifest_id", "left_semi")

    @cached_property
    def chosen_records(self) -> DataFrame:
        """Records of chosen manifests only: unchosen files are never parsed."""
        ids = self.to_parse.select("manifest_id")
        return self.inputs.manifest_records.join(ids, "manifest_id", "left_semi")

    @cached_property
    def parsed(self) -> parsing.ParsedManifests:
        return parsing.parse_records(self.chosen_records, self.config.block_size)

    @cached_property
    def parsed_all(self) -> parsing.ParsedManifests:
        """Every manifest in the records, chosen or not (for file-level reports)."""
        return parsing.parse_records(self.inputs.manifest_records, self.config.block_size)

    # -- model and validation ------------------------------------------------
    @cached_property
    def model_index(self) -> model.ModelIndex:
        limit = self.config.broadcast_row_limit
        return model.ModelIndex(
            self.inputs.small("data_model", limit),
            self.config,
            self.inputs.is_small("data_model", limit),
        )

    @cached_property
    def components(self) -> DataFrame:
        return validation.manifest_components(self.parsed, self.config)

    @cached_property
    def reviewed(self) -> DataFrame:
        return materialize(
            validation.review_manifests(
                self.to_parse, self.parsed, self.components, self.model_index, self.config
            )
        )

    @cached_property
    def accepted(self) -> DataFrame:
        if self.accepted_override is not None:
            return self.accepted_override
        return validation.accepted_manifests(self.reviewed, self.config)

    @cached_property
    def rejected(self) -> DataFrame:
        return validation.rejected_manifests(self.reviewed)

    @cached_property
    def accepted_components(self) -> DataFrame:
        return validation.classify(self.accepted.select("component").distinct(), self.config)

    @cached_property
    def base_attributes(self) -> DataFrame:
        return model.base_attributes(self.accepted_components, self.model_index)

    @cached_property
    def resolved(self) -> DataFrame:
        return model.resolved_attributes(self.accepted_components, self.model_index)

    @cached_property
    def attribute_lists(self) -> DataFrame:
        return model.attribute_lists(self.resolved)

    @cached_property
    def ordered_attributes(self) -> DataFrame:
        """component, ordinal, attribute."""
        return model.ordered_attributes(self.attribute_lists)

    # -- conform -------------------------------------------------------------
    @cached_property
    def layouts(self) -> DataFrame:
        lay = conform.component_layouts(self.attribute_lists, self.config)
        return materialize(lay.join(self.accepted_components, "component"))

    @cached_property
    def manifest_layouts(self) -> DataFrame:
        return materialize(
            conform.manifest_layouts(
                self.accepted, self.parsed, self.layouts.drop("is_assay", "is_accessory"), self.config
            )
        )

    @cached_property
    def conformed(self) -> DataFrame:
        rows = conform.conformed_rows(self.parsed, self.manifest_layouts, self.config)
        if self.carried_rows is not None:
            rows = rows.unionByName(self.carried_rows, allowMissingColumns=True)
        return materialize(rows)

    @cached_property
    def conformed_cells(self) -> DataFrame:
        return conform.conformed_cells(self.conformed, self.ordered_attributes, self.config)

    def rows_with(self, attributes: list[str]) -> DataFrame:
        """The conformed rows with the cells of these attributes as columns."""
        return conform.with_cells(self.conformed, self.attribute_lists, attributes, self.config)

    @cached_property
    def published_columns(self) -> DataFrame:
        """component, column_name of every published table."""
        columns = cat.catalog_columns(self.layouts, self.config)
        return columns.select("component", sanitize_name(F.col("name")).alias("column_name"))

    # -- enrichment ----------------------------------------------------------
    @cached_property
    def assay_rows(self) -> DataFrame:
        return self.conformed.where(F.col("is_assay"))

    @cached_property
    def assay_with_files(self) -> DataFrame:
        return enrich.join_file_facts(self.assay_rows, self.active_files, "entity_id")

    @cached_property
    def assay_with_releases(self) -> DataFrame:
        return enrich.join_releases(self.assay_rows, self.inputs.released_entities, "entity_id")

    @cached_property
    def accessory_rows(self) -> DataFrame:
        return self.conformed.where(F.col("is_accessory") & ~F.col("is_assay"))

    @cached_property
    def accessory_with_releases(self) -> DataFrame:
        return enrich.join_releases(self.accessory_rows, self.inputs.released_entities, "link_id", with_cds=False)

    @cached_property
    def published_rows(self) -> DataFrame:
        """All components' different rows with every enrichment.

        Columns: component, pub, center, manifest_id, version, File_Size, md5,
        Cloud_Storage_Path, Data_Release, CDS_Release, rel_entity_id, copies.
        Equal rows are one row with their number as ``copies``, counted before the
        joins where these multiply rows: rows without an entity match all releases
        without one, and both grow with the data.
        """
        keep = ["component", "pub", "center", "manifest_id", "version"]

        def assay() -> DataFrame:
            rows = self.assay_rows.select(*keep, "entity_id")
            return enrich.enrich_assay_rows(rows, self.active_files, self.inputs.released_entities).drop("entity_id")

        def accessory() -> DataFrame:
            rows = self.accessory_rows.select(*keep, "link_id")
            return enrich.link_accessory_rows(rows, self.inputs.released_entities).drop("link_id")

        def plain() -> DataFrame:
            return enrich.counted(self.conformed.where(~F.col("is_assay") & ~F.col("is_accessory")).select(*keep))

        # A single component needs only the joins of its own kind, and reads only their tables.
        if self.only_component is None:
            kinds = [assay, accessory, plain]
        elif any(token in self.only_component for token in self.config.assay_tokens):
            kinds = [assay]
        else:
            kinds = [accessory if self.only_component == self.config.accessory_component else plain]
        rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), (kind() for kind in kinds))
        types = {name: "string" for name in ("md5", "Cloud_Storage_Path", "Data_Release", "CDS_Release", "rel_entity_id")}
        added = {"File_Size": "long"} | types
        columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in added.items()]
        copies = F.coalesce("copies", F.lit(1)) if "copies" in rows.columns else F.lit(1)
        return rows.select(*keep, *columns, (F.col("repeats") * copies).alias("copies"))

    @cached_property
    def distinct_rows(self) -> DataFrame:
        """Published rows with repeats removed (nulls equal), all components at once."""
        return self.published_rows.drop("copies")

    # -- catalog -------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        """The schema catalog of every component (small; saved once built)."""
        return materialize(self._catalog())

    def _catalog(self) -> DataFrame:
        columns = cat.catalog_columns(self.layouts, self.config)
        limit = self.config.broadcast_row_limit
        small = self.inputs.is_small("data_model", limit) and self.inputs.is_small("column_notes", limit)
        return cat.schema_catalog(
            columns,
            self.inputs.small("data_model", limit),
            self.inputs.small("column_notes", limit),
            self.config,
            small,
        )

    def column_name_collisions(self) -> DataFrame:
        return cat.column_name_collisions(self.catalog)

    def component_sink_collisions(self) -> DataFrame:
        return cat.component_sink_collisions(self.accepted)
