-- Each closure file as a list of lines, and whether the first is the feed's header.
SELECT file_id, body,
    string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
    regexp_replace(lines[1], '^' || chr(65279), '')
        = 'ID,id_rechov,me_k_rechov,me_shem_rechov,ad_k_rechov,ad_shem_rechov,tr_from,tr_to,k_sug,t_sug,k_sgira,shaot,sw_laila'
        AS accepted
FROM closure_files
