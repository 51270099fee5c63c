-- Feed rows with the id and the three numbers parsed from stripped text.
-- Stripped characters: the Unicode White_Space set and U+001C..U+001F.
with stripped as (
    select archivo_origen, fila_csv,
           trim(id_prestamo, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) as s_id,
           trim(dias_prestamo, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) as s_dias,
           trim(multa_diaria, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) as s_multa,
           trim(total_multa, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) as s_total
    from prestamos_crudos
),
parsed as (
    select archivo_origen, fila_csv,
           case when regexp_full_match(s_id, '[+-]?[0-9]+(\.0*)?')
                then try_cast(regexp_replace(s_id, '\.0*$', '') as bigint) end as id_prestamo,
           case when regexp_full_match(s_dias, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(s_dias as double) end as dias_prestamo,
           case when regexp_full_match(s_multa, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(s_multa as double) end as multa_diaria,
           case when regexp_full_match(s_total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(s_total as double) end as total_multa
    from stripped
),
ranked as (
    select *,
           first_value(archivo_origen) over w as primer_archivo,
           first_value(fila_csv) over w as primera_fila_csv,
           id_prestamo is not null and row_number() over w > 1 as duplicado,
           not coalesce(dias_prestamo * multa_diaria = total_multa, false) as incorrecto
    from parsed
    window w as (partition by coalesce(id_prestamo::varchar, 'row ' || archivo_origen || ' ' || fila_csv)
                 order by archivo_origen, fila_csv
                 rows between unbounded preceding and current row)
),
classified as (
    select *,
           case when duplicado then 'id_prestamo duplicado'
                when incorrecto then 'total_multa incorrecto' end as motivo
    from ranked
)
select archivo_origen, fila_csv, dias_prestamo * multa_diaria as esperado, total_multa, incorrecto from ranked
