-- uses: production
SELECT
    area_id,
    strftime(obs_date, '%Y-%m-%d 00:00:00') AS date_text,
    saungdpmombd AS field_1,
    arengdpmombd AS field_2,
    irnngdpmombd AS field_3,
    saunxgo AS field_4,
    dpccrv1q225sbea AS field_5,
    qatngdpmombd AS field_6,
    kazngdpmombd AS field_7,
    irqnxgo AS field_8,
    irnnxgo AS field_9,
    kwtngdpmombd AS field_10,
    ipn213111s AS field_11,
    pcu213111213111 AS field_12
FROM production
