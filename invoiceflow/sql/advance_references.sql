-- How settlement invoices reference their advances, per form version.
with l as (
    select h.doc_id, h.a.advance_id as advance_id
    from (select doc_id, unnest(advances) as a from bo_headers) h
    where h.a.advance_id in (select doc_id from bo_headers)
    group by h.doc_id, h.a.advance_id),
a as (
    select l.doc_id, l.advance_id, rtrim(b.doc_number) as num,
           case when trim(coalesce(b.registry_number, '')) <> '' then b.registry_number end as reg
    from l join bo_headers b on b.doc_id = l.advance_id)
select doc_id, advance_id, 1 as version, num as reference, false as is_registered from a
union all
select doc_id, advance_id, 2, coalesce(reg, num), reg is not null from a
