-- Correction section per version for corrections whose original was found.
with bo_link as (
    select c.doc_id, c.description as d, o.issued_at as oi, rtrim(o.doc_number) as onum,
           case when trim(coalesce(o.registry_number, '')) <> '' then o.registry_number end as oreg
    from bo_headers c join bo_headers o on o.doc_id = c.corrects_id
    where c.doc_type = 'correction' and c.corrects_id <> 0),
pos_link as (
    select doc_id, d, oi, onum, oreg from (
        select c.doc_id, c.comment as d, try_strptime(o.issued_text, '%Y-%m-%d %H:%M:%S.%g') as oi,
               rtrim(o.doc_number) as onum,
               case when trim(coalesce(o.registry_number, '')) <> '' then o.registry_number end as oreg,
               row_number() over (partition by c.doc_id order by o.doc_id) as rn
        from pos_register c join pos_register o on o.till_id = c.till_id and o.link_no = c.corrects_link_no
        where c.type_code is distinct from 'F' and c.corrects_link_no <> 0) where rn = 1),
links as (select * from bo_link union all select * from pos_link)
select doc_id, v.version,
       case when trim(coalesce(d, '')) <> '' then trim(d) else 'Korekta dokumentu' end as reason,
       case when v.version = 1 then 1 end as correction_type,
       oi::date as original_date, onum as original_number,
       case when v.version = 2 and oreg is not null then 1 end as registry_flag,
       oreg as original_registry_number
from links cross join (values (1), (2)) v(version)
