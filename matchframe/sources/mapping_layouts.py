"""Columns of the consolidated mapping table, and the three team workbook layouts that feed it."""

from matchframe.sources.workbooks import Layout

# Columns of the consolidated mapping: the team's tag, followed by the columns read from its workbook.
AREA_COLUMN = "Area"
MAPPING_COLUMNS = (
    "MappingStatus",
    "ExtractName",
    "Domain",
    "SubDomain",
    "EDWColumnName",
    "EDWTableName",
    "EAPColumnName",
    "EAPTableName",
    "EAPConsumptionTableName",
    "EAPConsumptionColumnName",
    "EAPSchemaName",
    "Comments",
)

# Tags, sheet names, ranges and headers, keyed by layout number. Trailing spaces are part of the headers.
MAPPING_LAYOUTS = {
    1: Layout(
        tag="Alice",
        sheet="Mapping",
        ranges="A:H,J:O,S:V",
        headers={
            "MappingStatus": "Mapping Status",
            "ExtractName": "Alice EDW Extract Name",
            "Domain": "Domain",
            "SubDomain": "Sub-Domain",
            "EDWColumnName": "EDW Column Name",
            "EDWTableName": "EDW Table Name ",
            "EAPColumnName": "EAP Column Name",
            "EAPTableName": "EAP Table Name",
            "EAPSchemaName": "EAP Schema Name",
            "Comments": "Comment",
        },
    ),
    2: Layout(
        tag="ChannelODS",
        sheet="Channel-ODS",
        ranges="A:M",
        headers={
            "MappingStatus": "Mapping Status",
            "ExtractName": "Extract Name/Workflow Name",
            "Domain": "Domain",
            "SubDomain": "Sub-Domain",
            "EDWColumnName": "EDW Physical Column Name",
            "EDWTableName": "EDW table Name",
            "EAPColumnName": "EAP Column",
            "EAPTableName": "EAP Table ",
            "EAPConsumptionTableName": "EAP Consumption Table ",
            "EAPConsumptionColumnName": "EAP Consumption Column ",
            "Comments": "Comments",
        },
    ),
    3: Layout(
        tag="SIQP",
        sheet="SIQP mapping",
        ranges="A:O",
        headers={
            "MappingStatus": "Mapping Status",
            "ExtractName": "Extract Name/Workflow Name",
            "Domain": "Domain",
            "SubDomain": "Subdomain (Data Subject)",
            "EDWColumnName": "EDW Physical Column Name",
            "EDWTableName": "EDW table Name",
            "EAPColumnName": "EAP Column",
            "EAPTableName": "EAP Table",
            "EAPConsumptionTableName": "EAP Consumption Table",
            "EAPConsumptionColumnName": "EAP Consumption Column",
            "Comments": "Comments",
        },
    ),
}
