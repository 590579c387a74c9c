"""Explicit schemas for all inputs. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """An unquoted, tab-separated feed whose fields are all staged as strings.

    Attributes:
        name: the name of the staged table, and the prefix of the feed's file names.
        published_as: the file name used by the feed's publisher, which is also accepted.
        fields: the field names in file order.
        id_fields: fields that contain a single id.
        id_list_fields: fields that contain `;`-separated ids.
        named_fields: the required fields of a feed whose publisher adds and reorders columns.
            A file whose header contains all of them is parsed by column name instead of by position.
    """

    name: str
    published_as: str
    fields: tuple[str, ...]
    id_fields: tuple[str, ...]
    id_list_fields: tuple[str, ...] = ()
    named_fields: tuple[str, ...] = ()
    has_header: bool = True

    @property
    def schema(self) -> str:
        return ", ".join(f"{field} string" for field in self.fields)


# The four public feeds, with their fields in file order.
GENE_DICTIONARY = Feed(
    name="gene_dictionary",
    published_as="hgnc_complete_set",
    fields=tuple("""
        hgnc_id symbol name locus_group locus_type status location location_sortable alias_symbol
        alias_name prev_symbol prev_name gene_family gene_family_id date_approved_reserved
        date_symbol_changed date_name_changed date_modified entrez_id ensembl_gene_id vega_id ucsc_id
        ena refseq_accession ccds_id uniprot_ids pubmed_id mgd_id rgd_id lsdb cosmic omim_id mirbase
        homeodb snornabase bioparadigms_slc orphanet pseudogene_org horde_id merops imgt iuphar
        kznf_gene_catalog mamit_trnadb cd lncrnadb enzyme_id intermediate_filament_db rna_central_ids
        """.split()),
    id_fields=("entrez_id",),
    named_fields=("symbol", "entrez_id"),
)
GENE_INFO = Feed(
    name="gene_info",
    published_as="gene_info",
    fields=tuple("""
        tax_id gene_id symbol locus_tag synonyms db_xrefs chromosome map_location description
        type_of_gene symbol_from_nomenclature_authority full_name_from_nomenclature_authority
        nomenclature_status other_designations modification_date feature_type
        """.split()),
    id_fields=("gene_id",),
)
CURATED_LINKS = Feed(
    name="curated_links",
    published_as="gene2pubmed",
    fields=("tax_id", "gene_id", "pubmed_id"),
    id_fields=("gene_id", "pubmed_id"),
)
MINED_ANNOTATIONS = Feed(
    name="mined_annotations",
    published_as="gene2pubtator3",
    fields=("pmid", "type", "concept_id", "mentions", "resource"),
    id_fields=("pmid",),
    id_list_fields=("concept_id",),
    has_header=False,
)

FEEDS = (GENE_DICTIONARY, GENE_INFO, CURATED_LINKS, MINED_ANNOTATIONS)

TABLE_SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    "citation_records": "record_id long, file_name string, issued_at timestamp, xml string",
    "feed_lines": "line_id long, feed string, file_name string, line_no long, line string",
    "search_requests": "request_id long, sent_at timestamp, genes string, keywords string, type string",
    "relevance_labels": "request_id long, symbol string, grade int",
    "profile_changes": "seq long, changed_at timestamp, source string, symbol string, text string",
    "word_forms": "term string, lemma string",
}
