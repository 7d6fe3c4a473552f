-- Each data_type (NULL included) with its metadata class under both type lists.
SELECT data_type,
       CASE WHEN upper(data_type) IN ('INTEGER', 'BIGINT', 'SMALLINT', 'NUMERIC', 'DECIMAL', 'REAL', 'DOUBLE PRECISION') THEN 'NUMBER'
            WHEN upper(data_type) IN ('TEXT', 'VARCHAR', 'CHAR', 'BPCHAR') THEN 'STRING'
            WHEN upper(data_type) IN ('TIMESTAMP', 'TIMESTAMPTZ', 'DATE', 'TIME', 'TIMETZ') THEN 'DATETIME'
            WHEN upper(data_type) = 'BOOLEAN' THEN 'BOOLEAN'
            ELSE 'OTHER' END AS metadata_type,
       CASE WHEN upper(data_type) IN ('INTEGER', 'BIGINT', 'SMALLINT', 'NUMERIC', 'DECIMAL', 'REAL', 'DOUBLE PRECISION') THEN 'NUMBER'
            WHEN upper(data_type) IN ('TEXT', 'VARCHAR', 'CHAR', 'BPCHAR', 'CHARACTER VARYING', 'CHARACTER') THEN 'STRING'
            WHEN upper(data_type) IN ('TIMESTAMP', 'TIMESTAMPTZ', 'DATE', 'TIME', 'TIMETZ',
                                      'TIMESTAMP WITH TIME ZONE', 'TIMESTAMP WITHOUT TIME ZONE',
                                      'TIME WITH TIME ZONE', 'TIME WITHOUT TIME ZONE') THEN 'DATETIME'
            WHEN upper(data_type) = 'BOOLEAN' THEN 'BOOLEAN'
            ELSE 'OTHER' END AS metadata_type_corrected,
       count(*) AS columns
FROM info_columns
GROUP BY data_type
