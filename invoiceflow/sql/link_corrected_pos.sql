-- Original of every till correction by link number on the same till; lowest doc_id wins.
with m as (
    select c.doc_id, o.doc_id as original_id, rtrim(o.doc_number) as original_number,
           try_strptime(o.issued_text, '%Y-%m-%d %H:%M:%S.%g') as original_issued_at,
           case when trim(coalesce(o.registry_number, '')) <> '' then o.registry_number end as original_registry_number,
           row_number() over (partition by c.doc_id order by o.doc_id) as rn
    from pos_register c join pos_register o on o.till_id = c.till_id and o.link_no = c.corrects_link_no
    where c.type_code is distinct from 'F' and c.corrects_link_no <> 0)
select doc_id, original_id, original_number, original_issued_at, original_registry_number from m where rn = 1
