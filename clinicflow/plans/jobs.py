"""Runnable jobs: each reads the clinic tables under ``folder`` and returns a DataFrame.

Every function here has the signature ``(spark, folder)`` so a scheduler (or a
command line) can run any job by name over a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.operators import (audits, changes, clinical, demand, desk_lookups, exports, imports,
                                  merges, patches, patient_records, quality, rebooking, registry,
                                  removals, reports, research, similar_cases, slots, views)
from clinicflow.session import new_run_dir
from clinicflow.sources import uploads, workbooks
from clinicflow.plans.publish import run_and_publish
from clinicflow.sources import desk
from clinicflow.sources.tables import read_clinic, read_table, table_path


def _clinic(spark: SparkSession, folder: str):
    return read_clinic(spark, folder)


# ------------------------------------------------------------------ reports
def run_doctor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.doctor_revenue(_clinic(spark, folder))


def run_doctor_appointment_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.doctor_appointment_count(_clinic(spark, folder))


def run_city_patient_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_patient_count(_clinic(spark, folder))


def run_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_summary(_clinic(spark, folder))


def run_daily_summary_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_summary_all_days(_clinic(spark, folder))


def run_doctor_workload(spark: SparkSession, folder: str) -> DataFrame:
    return reports.doctor_workload(_clinic(spark, folder))


def run_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_counts(_clinic(spark, folder))


def run_doctor_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.doctor_impact(_clinic(spark, folder))


def run_session_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_impact(_clinic(spark, folder))


def run_active_specializations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_specializations(_clinic(spark, folder))


def run_patient_id_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.patient_id_range(_clinic(spark, folder))


def run_next_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.next_ids(_clinic(spark, folder))


# ------------------------------------------------------------------ views
def run_scan_table(spark: SparkSession, folder: str) -> DataFrame:
    return exports.scan_table(read_table(spark, folder, "appointment"), "appointment")


def run_list_doctors(spark: SparkSession, folder: str) -> DataFrame:
    return views.list_doctors(_clinic(spark, folder))


def run_doctors_by_specialization(spark: SparkSession, folder: str) -> DataFrame:
    return views.doctors_by_specialization(_clinic(spark, folder))


def run_doctor_picker(spark: SparkSession, folder: str) -> DataFrame:
    return views.doctor_picker(_clinic(spark, folder))


def run_list_patients(spark: SparkSession, folder: str) -> DataFrame:
    return views.list_patients(_clinic(spark, folder))


def run_patients_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return views.patients_by_city(_clinic(spark, folder))


def run_availability_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.availability_view(_clinic(spark, folder))


def run_weekly_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return views.weekly_timetable(_clinic(spark, folder))


def run_appointment_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.appointment_view(_clinic(spark, folder))


def run_appointments_at_time(spark: SparkSession, folder: str) -> DataFrame:
    return views.appointments_at_time(_clinic(spark, folder))


def run_appointments_without_consultation(spark: SparkSession, folder: str) -> DataFrame:
    return views.appointments_without_consultation(_clinic(spark, folder))


def run_unbilled_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return views.unbilled_appointments(_clinic(spark, folder))


def run_appointment_details(spark: SparkSession, folder: str) -> DataFrame:
    return views.appointment_details(_clinic(spark, folder))


def run_todays_queue(spark: SparkSession, folder: str) -> DataFrame:
    return views.todays_queue(_clinic(spark, folder))


def run_remaining_queue(spark: SparkSession, folder: str) -> DataFrame:
    return views.remaining_queue(_clinic(spark, folder))


def run_completed_consultations(spark: SparkSession, folder: str) -> DataFrame:
    return views.completed_consultations(_clinic(spark, folder))


def run_consultation_record(spark: SparkSession, folder: str) -> DataFrame:
    return views.consultation_record(_clinic(spark, folder))


def run_consultation_details(spark: SparkSession, folder: str) -> DataFrame:
    return views.consultation_details(_clinic(spark, folder))


def run_bill_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.bill_view(_clinic(spark, folder))


# ------------------------------------------------------------------ slot search
def run_normalize_session_times(spark: SparkSession, folder: str) -> DataFrame:
    return slots.normalize_session_times(read_table(spark, folder, "availability"))


def run_normalize_appointment_times(spark: SparkSession, folder: str) -> DataFrame:
    return slots.normalize_appointment_times(read_table(spark, folder, "appointment"))


def run_token_grid(spark: SparkSession, folder: str) -> DataFrame:
    return slots.token_grid(read_table(spark, folder, "availability"))


def run_expand_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return slots.expand_sessions(_clinic(spark, folder))


def run_used_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return slots.used_tokens(read_table(spark, folder, "appointment"))


def run_sessions_covering_time(spark: SparkSession, folder: str) -> DataFrame:
    return slots.sessions_covering_time(read_table(spark, folder, "availability"))


def run_first_free_slot(spark: SparkSession, folder: str) -> DataFrame:
    return slots.first_free_slot(_clinic(spark, folder))


def run_search_slots(spark: SparkSession, folder: str) -> DataFrame:
    return slots.search_slots(_clinic(spark, folder))


def run_page_slots(spark: SparkSession, folder: str) -> DataFrame:
    return slots.page_slots(_clinic(spark, folder))


def run_full_session_dates(spark: SparkSession, folder: str) -> DataFrame:
    return slots.full_session_dates(_clinic(spark, folder))


def run_token_gap_session_dates(spark: SparkSession, folder: str) -> DataFrame:
    return slots.token_gap_session_dates(_clinic(spark, folder))


def run_session_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return slots.session_utilization(_clinic(spark, folder))


# ------------------------------------------------------------------ desk log
def run_dedupe_desk_log(spark: SparkSession, folder: str) -> DataFrame:
    return desk.dedupe_desk_log(read_table(spark, folder, "desk_entry"))


def run_validate_desk_entries(spark: SparkSession, folder: str) -> DataFrame:
    return desk.validate_desk_entries(read_table(spark, folder, "desk_entry"))


def run_resolve_patients(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return desk_lookups.resolve_patients(c.desk_entry, c)


def run_find_doctors(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return desk_lookups.find_doctors(c.desk_entry, c)


def run_resolve_appointments(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return desk_lookups.resolve_appointments(c.desk_entry, c)


def run_recheck_slots(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return desk_lookups.recheck_slots(c.desk_entry, c)


def run_schedule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return desk_lookups.schedule_conflicts(c.desk_entry, c)


def run_batch_slot_search(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return desk_lookups.batch_slot_search(c.desk_entry, c)


# ------------------------------------------------------------------ desk changes
def run_process_bookings(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, changes.process_bookings(c.desk_entry, c), "process_bookings")


def run_cancel_appointments(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, changes.cancel_appointments(c.desk_entry, c),
                           "cancel_appointments")


def run_process_payments(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, changes.process_payments(c.desk_entry, c), "process_payments")


def run_process_bills(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, changes.process_bills(c.desk_entry, c), "process_bills")


def run_process_consultations(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, changes.process_consultations(c.desk_entry, c),
                           "process_consultations")


def run_sync_appointment_status(spark: SparkSession, folder: str) -> DataFrame:
    return run_and_publish(spark, changes.sync_appointment_status(_clinic(spark, folder)),
                           "sync_appointment_status")


def run_propagate_specialization(spark: SparkSession, folder: str) -> DataFrame:
    return run_and_publish(spark, changes.propagate_specialization(_clinic(spark, folder)),
                           "propagate_specialization")


def run_add_patients(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, registry.add_patients(c.desk_entry, c), "add_patients")


def run_add_doctors(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, registry.add_doctors(c.desk_entry, c), "add_doctors")


def run_add_sessions(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, registry.add_sessions(c.desk_entry, c), "add_sessions")


def run_deactivate_doctors(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, removals.deactivate_doctors(c.desk_entry, c), "deactivate_doctors")


def run_deactivate_sessions(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, removals.deactivate_sessions(c.desk_entry, c), "deactivate_sessions")


def run_delete_doctors(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, removals.delete_doctors(c.desk_entry, c), "delete_doctors")


def run_delete_sessions(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, removals.delete_sessions(c.desk_entry, c), "delete_sessions")


def run_delete_patients(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, removals.delete_patients(c.desk_entry, c), "delete_patients")


def run_retire_or_delete(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, removals.retire_or_delete(c.desk_entry, c), "retire_or_delete")


# ------------------------------------------------------------------ quality and audits
def run_check_table_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_table_constraints(_clinic(spark, folder))


def run_check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(_clinic(spark, folder))


def run_find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.find_orphans(_clinic(spark, folder))


def run_validate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_contacts(_clinic(spark, folder))


def run_load_clinic_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    from clinicflow.plans.snapshot import load_clinic_snapshot
    return load_clinic_snapshot(spark, folder)[1]


def run_bill_arithmetic_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.bill_arithmetic_audit(_clinic(spark, folder))


def run_status_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.status_consistency_audit(_clinic(spark, folder))


def run_doctor_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return audits.doctor_month_scorecard(_clinic(spark, folder))


def run_approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_patients(_clinic(spark, folder))


def run_booking_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.booking_lead_time_quantiles(_clinic(spark, folder))


# ------------------------------------------------------------------ upload files
def run_parse_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.parse_upload_files(read_table(spark, folder, "upload_file"))


def run_detect_upload_format(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.detect_upload_format(read_table(spark, folder, "upload_file"))


def run_clean_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    return imports.clean_upload_records(read_table(spark, folder, "upload_file"))


def run_import_patient_files(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, imports.import_patient_files(c.upload_file, c),
                           "import_patient_files")


def run_import_doctor_files(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, imports.import_doctor_files(c.upload_file, c),
                           "import_doctor_files")


def run_resolve_unique_clashes(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return imports.resolve_unique_clashes(c.upload_file, c)


# ------------------------------------------------------------------ exports
REVENUE_TITLE = "DOCTOR-WISE REVENUE REPORT"
REVENUE_HEADERS = ["Doctor ID", "Doctor Name", "Specialization", "Bill Count", "Revenue"]


def run_format_for_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.format_for_export(read_table(spark, folder, "billing"))


def run_export_patients(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    target = f"{new_run_dir(spark, 'export_patients')}/patients.{fmt}"
    return exports.export_table(read_table(spark, folder, "patient"), target, ["patient_id"])


def run_export_doctors(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    target = f"{new_run_dir(spark, 'export_doctors')}/doctors.{fmt}"
    return exports.export_table(read_table(spark, folder, "doctor"), target, ["doctor_id"])


def run_write_pipe_text(spark: SparkSession, folder: str) -> DataFrame:
    lines = exports.pipe_text_lines(read_table(spark, folder, "patient"), ["patient_id"])
    return exports.text_output(spark, lines, f"{new_run_dir(spark, 'pipe_text')}/patients.txt")


def run_write_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    report = reports.doctor_revenue(_clinic(spark, folder))
    lines = exports.fixed_width_lines(report, REVENUE_TITLE, REVENUE_HEADERS)
    return exports.text_output(spark, lines, f"{new_run_dir(spark, 'fixed_width')}/revenue.txt")


def run_update_patients(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, patches.update_patients(c.desk_entry, c), "update_patients")


def run_update_doctors(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, patches.update_doctors(c.desk_entry, c), "update_doctors")


def run_update_sessions(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, patches.update_sessions(c.desk_entry, c), "update_sessions")


def run_update_appointments(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, patches.update_appointments(c.desk_entry, c), "update_appointments")


def run_update_consultations(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    return run_and_publish(spark, patches.update_consultations(c.desk_entry, c), "update_consultations")


def run_rebook_displaced_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return run_and_publish(spark, rebooking.rebook_displaced(_clinic(spark, folder)),
                           "rebook_displaced_appointments")


# ------------------------------------------------------------------ whole-log replay
def run_desk_log_replay(spark: SparkSession, folder: str) -> DataFrame:
    from clinicflow.plans.replay import replay_desk_log
    return replay_desk_log(spark, folder, new_run_dir(spark, "desk_log_replay"))


# ------------------------------------------------------------------ learned and fuzzy
def run_cancellation_risk(spark: SparkSession, folder: str) -> DataFrame:
    from clinicflow.operators.risk import cancellation_risk
    return cancellation_risk(_clinic(spark, folder))


def run_duplicate_patient_candidates(spark: SparkSession, folder: str) -> DataFrame:
    from clinicflow.operators.duplicates import duplicate_patient_candidates
    return duplicate_patient_candidates(_clinic(spark, folder))


def run_session_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.session_overlaps(_clinic(spark, folder))


def run_appointment_time_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.appointment_time_mismatch(_clinic(spark, folder))


def run_export_report(spark: SparkSession, folder: str) -> DataFrame:
    c = _clinic(spark, folder)
    made = {"doctor_appointment_count": reports.doctor_appointment_count(c),
            "city_patient_count": reports.city_patient_count(c),
            "doctor_revenue": reports.doctor_revenue(c),
            "daily_summary": reports.daily_summary(c),
            "weekly_timetable": views.weekly_timetable(c).select(*exports.TIMETABLE_COLUMNS)}
    return exports.export_reports(made, new_run_dir(spark, "reports"))


def run_overdue_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    return views.overdue_follow_ups(_clinic(spark, folder))


def run_read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.uploaded_workbooks(spark.read.parquet(table_path(folder, "workbook_file")))


def run_forecast_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.forecast_daily_demand(_clinic(spark, folder))


def run_export_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    records = patient_records.patient_records(_clinic(spark, folder))
    return patient_records.write_documents(records, f"{new_run_dir(spark, 'patient_records')}/json")


def run_merge_duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    return run_and_publish(spark, merges.merge_duplicate_patients(_clinic(spark, folder)),
                           "merge_duplicate_patients")


# ------------------------------------------------------------------ treatments and research
def run_overlapping_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    return run_and_publish(spark, clinical.overlapping_prescriptions(_clinic(spark, folder)),
                           "overlapping_prescriptions")


def run_diagnosis_surges(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.diagnosis_surges(_clinic(spark, folder))


def run_similar_past_cases(spark: SparkSession, folder: str) -> DataFrame:
    return similar_cases.similar_past_cases(_clinic(spark, folder))


def run_deidentified_visits(spark: SparkSession, folder: str) -> DataFrame:
    return research.deidentified_visits(_clinic(spark, folder))
