"""Schemas for device events and the service's tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def to_catalog_schema(schema: StructType) -> StructType:
    """Lowercase top-level field names to match the catalog, leaving nested names unchanged."""
    return StructType(
        [StructField(field.name.lower(), field.dataType) for field in schema]
    )


# Device event schema. Field names match the client payload exactly because JSON keys are case-sensitive.
EVENT_SCHEMA = struct(
    apiVersion=STRING,
    appData=struct(name=STRING, version=STRING),
    deviceBrand=STRING,
    deviceClass=STRING,
    deviceFamily=STRING,
    deviceManufacturer=STRING,
    deviceModel=STRING,
    event=struct(
        action=STRING,
        availableMemory=BIGINT,
        backendConnectivity=STRING,
        bitrate=BIGINT,
        communication=STRING,
        connectivity=STRING,
        context=STRING,
        epgId=STRING,
        errorCode=STRING,
        errorMessage=STRING,
        fileId=STRING,
        fileType=STRING,
        hdmiVersion=STRING,
        interface=STRING,
        languageId=STRING,
        mediaId=BIGINT,
        mediaPosition=FLOAT,
        mediaType=STRING,
        metric=STRING,
        networkInUse=STRING,
        overlayAction=STRING,
        param1=STRING,
        param2=STRING,
        param3=STRING,
        playbackAction=STRING,
        rcPairingStatus=STRING,
        recordingId=STRING,
        screenOrientation=STRING,
        separateAudio=STRING,
        status=STRING,
        upSince=BIGINT,
        usedMemory=BIGINT,
        value=FLOAT,
        videoResolution=STRING,
        wifiFrequency=STRING,
        wifiSignal=FLOAT,
        wifiSsid=STRING,
    ),
    eventId=STRING,
    eventType=STRING,
    externalKey=STRING,
    firmware=STRING,
    groupId=BIGINT,
    header=struct(
        deviceBrand=STRING,
        deviceFamily=STRING,
        host=STRING,
        osName=STRING,
        osVersion=STRING,
        userAgent=STRING,
    ),
    hhId=BIGINT,
    ingestionTimestamp=BIGINT,
    osName=STRING,
    osVersion=STRING,
    sequenceId=STRING,
    timestamp=BIGINT,
    udid=STRING,
    userId=BIGINT,
)

TABLE_SCHEMAS = {
    "stream_records": struct(
        seq_no=BIGINT,
        shard=INT,
        partition_key=STRING,
        arrival_ts=TIMESTAMP,
        payload=STRING,
    ),
    "device_events": to_catalog_schema(EVENT_SCHEMA),
    "landed_files": struct(file_path=STRING, written_ts=TIMESTAMP, content=STRING),
    "metric_samples": struct(
        ts=TIMESTAMP,
        namespace=STRING,
        metric=STRING,
        dims=MapType(STRING, STRING),
        value=DOUBLE,
        received_ts=TIMESTAMP,
    ),
    "deployments": struct(
        stream_name=STRING,
        job_name=STRING,
        script=STRING,
        workers=INT,
        shards=INT,
        region=STRING,
        created_ts=TIMESTAMP,
    ),
    "load_runs": struct(
        producer=BIGINT,
        stream_name=STRING,
        region=STRING,
        duration_s=INT,
        rate=INT,
        status=STRING,
        start_ts=TIMESTAMP,
        end_ts=TIMESTAMP,
    ),
    "batch_progress": struct(
        job_name=STRING,
        run_id=STRING,
        batch_id=BIGINT,
        started_ts=TIMESTAMP,
        start_offset=BIGINT,
        end_offset=BIGINT,
        input_rows=BIGINT,
        output_rows=BIGINT,
        timing=struct(fetch_ms=BIGINT, write_ms=BIGINT, total_ms=BIGINT),
    ),
    "dashboard_series": struct(
        series_id=BIGINT,
        widget=STRING,
        namespace=STRING,
        metric=STRING,
        metric_type=STRING,
        stat=STRING,
        divisor_metric=STRING,
        limit_per_s=BIGINT,
        threshold=DOUBLE,
    ),
}
